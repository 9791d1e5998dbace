"""DuckDB SQL equivalents of `tuneloom.queries.preparation`, excluding random splits."""

from tuneloom.queries.common_sql import (
    CLEAN_FIRST_CTES,
    IS_COMPLETE,
    MEASURE_FIRST_CTES,
    MONTH_TEXT,
    box,
    fence,
    messages,
)

PREPARED_PAIRS = f"""
WITH {CLEAN_FIRST_CTES}
SELECT row_id, question, answer, topic, {messages("question", "answer")} AS messages FROM prepared
"""

LIGHTLY_PREPARED_PAIRS = f"""
WITH {MEASURE_FIRST_CTES}
SELECT row_id, prompt, response, topic, month_text, q_len, a_len FROM filtered
"""

MERGE_QA_DELIVERIES = f"WITH {CLEAN_FIRST_CTES} SELECT row_id, answer, n_seen, a_len > 3 AS passes FROM judged"

CLEANING_FUNNEL = f"""
WITH {CLEAN_FIRST_CTES}, {MEASURE_FIRST_CTES},
stages(recipe, stage, stage_no, n_rows) AS (
    SELECT 'script', 'input', 0, count(*) FROM qa_pairs
    UNION ALL SELECT 'script', 'complete', 1, count(*) FROM qa_pairs WHERE {IS_COMPLETE}
    UNION ALL SELECT 'script', 'deduplicated', 2, count(*) FROM winners
    UNION ALL SELECT 'script', 'long_enough', 3, count(*) FROM prepared
    UNION ALL SELECT 'notebook', 'input', 0, count(*) FROM qa_pairs
    UNION ALL SELECT 'notebook', 'deduplicated', 1, count(*) FROM firsts
    UNION ALL SELECT 'notebook', 'long_enough', 2, count(*) FROM filtered)
SELECT *, coalesce(lag(n_rows) OVER (PARTITION BY recipe ORDER BY stage_no) - n_rows, 0) AS n_dropped FROM stages
"""

DROP_REASONS = f"""
WITH {CLEAN_FIRST_CTES}, raw AS (SELECT row_id, question, {IS_COMPLETE} AS complete FROM qa_pairs)
SELECT raw.row_id,
    CASE WHEN NOT complete THEN 'missing' WHEN raw.row_id <> judged.row_id THEN 'duplicate'
        WHEN judged.a_len > 3 THEN 'kept' ELSE 'short' END AS outcome,
    judged.row_id AS winner_row_id,
    CASE WHEN raw.row_id = judged.row_id THEN judged.a_len END AS a_len
FROM raw LEFT JOIN judged ON CASE WHEN complete THEN raw.question END = raw_question
"""

DUPLICATES_AFTER_CLEANING = f"""
WITH {CLEAN_FIRST_CTES}
SELECT min(row_id) AS first_row_id, max(row_id) AS last_row_id, question,
    count(*) AS n_rows, count(DISTINCT answer) AS n_answers
FROM prepared GROUP BY question HAVING count(*) > 1
"""

COMPARE_RECIPES = f"""
WITH {CLEAN_FIRST_CTES}, {MEASURE_FIRST_CTES}
SELECT coalesce(p.row_id, f.row_id) AS row_id,
    CASE WHEN f.row_id IS NULL THEN 'script' WHEN p.row_id IS NULL THEN 'notebook' ELSE 'both' END AS kept_by,
    question = prompt AS same_question, answer = response AS same_answer
FROM prepared p FULL JOIN filtered f ON p.row_id = f.row_id
"""

MONTHLY_YIELD = f"""
SELECT coalesce({MONTH_TEXT}, 'unknown') AS month_text, count(*) AS n_rows,
    count(*) FILTER (outcome = 'missing') AS n_missing, count(*) FILTER (outcome = 'duplicate') AS n_duplicate,
    count(*) FILTER (outcome = 'short') AS n_short, count(*) FILTER (outcome = 'kept') AS n_kept,
    n_kept / n_rows AS kept_share, avg(a_len) FILTER (outcome = 'kept') AS mean_a_len
FROM qa_pairs JOIN ({DROP_REASONS}) USING (row_id) GROUP BY 1
"""

TOPIC_LENGTH_FENCES = f"""
WITH {CLEAN_FIRST_CTES}, boxes AS (SELECT topic, count(*) AS n_pairs, {box("a_len")} FROM winners GROUP BY topic)
SELECT boxes.*,
    count(*) FILTER (a_len < lower_fence OR a_len > upper_fence) AS n_outside_own,
    count(*) FILTER (a_len < {fence("lower", "a_len", "winners")} OR a_len > {fence("upper", "a_len", "winners")})
        AS n_outside_global
FROM boxes JOIN winners USING (topic) GROUP BY ALL
"""
