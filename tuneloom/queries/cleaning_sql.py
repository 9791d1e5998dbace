"""DuckDB reference queries for `tuneloom.queries.cleaning`."""

from tuneloom.queries.common_sql import (
    DEDUPLICATED_PAIRS_CTE,
    IS_COMPLETE,
    MONTH_TEXT,
    clip_to_fences,
    fence,
    glued,
    spaced,
    strip_tags,
    words,
)

MONTHS_AS_TEXT = f"SELECT row_id, {MONTH_TEXT} AS asked_month, rating FROM qa_pairs"

PAIR_TEXTS = "SELECT row_id, question, answer FROM qa_pairs"

COMPLETE_ROWS = (
    f"SELECT row_id, question, answer, topic FROM qa_pairs WHERE {IS_COMPLETE}"
)

DEDUP_KEEP_FIRST = (
    f"WITH {DEDUPLICATED_PAIRS_CTE} SELECT row_id, question, answer, topic FROM firsts"
)

ANSWERS_WITHOUT_TAGS = f"SELECT row_id, {strip_tags('answer')} AS answer FROM qa_pairs"

ANSWERS_ON_ONE_LINE = f"SELECT row_id, {spaced('answer')} AS answer FROM qa_pairs"

TEXTS_WITHOUT_NEWLINES = f"""
SELECT row_id, {glued("question")} AS question, {glued("answer")} AS answer, {glued("topic")} AS topic FROM qa_pairs
"""

WORD_COUNTS = f"SELECT row_id, {words('question')} AS q_len, {words('answer')} AS a_len FROM qa_pairs"

CLEAN_PAGE_TEXT = f"""
SELECT *, {words("spaced")} AS spaced_words, {words("glued")} AS glued_words
FROM (SELECT page_id, {spaced(strip_tags("html"))} AS spaced, {glued(strip_tags("html"))} AS glued FROM pages)
"""

LONG_ENOUGH_ROWS = f"""
WITH {DEDUPLICATED_PAIRS_CTE} SELECT * FROM (SELECT row_id, {clip_to_fences("a_len", "firsts")} AS a_len FROM firsts) WHERE a_len > 3
"""

CLIP_OUTLIERS = f"""
WITH numbers AS (SELECT row_id, {words("question")} AS q_len, {words("answer")} AS a_len, rating FROM qa_pairs)
SELECT row_id, q_len, a_len, {clip_to_fences("q_len", "numbers")} AS q_clipped, {clip_to_fences("a_len", "numbers")} AS a_clipped,
    {clip_to_fences("rating", "numbers")} AS rating_clipped
FROM numbers
"""

CLIPPER_FIT_APPLY = f"""
WITH lengths AS (SELECT pair_id, split_name, {words("answer")} AS a_len FROM qa_dataset),
training AS (SELECT * FROM lengths WHERE split_name = 'train')
SELECT *, {fence("lower", "a_len", "training")} AS lower_fence, {fence("upper", "a_len", "training")} AS upper_fence,
    {clip_to_fences("a_len", "training")} AS a_clipped
FROM lengths
"""

CLIPPED_RATINGS = f"SELECT row_id, rating, {clip_to_fences('rating', 'qa_pairs')} AS rating_clipped FROM qa_pairs"
