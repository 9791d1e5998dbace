"""DuckDB SQL equivalents of `tuneloom.queries.profiling`."""

from tuneloom.queries.common_sql import (
    DEDUPLICATED_PAIRS_CTE,
    MEASURE_FIRST_CTES,
    MONTH_TEXT,
    box,
    clip_to_fences,
    quartiles,
    words,
)

_LENGTHS_CTES = f"""{DEDUPLICATED_PAIRS_CTE},
lengths AS (
    SELECT row_id, 'q_len' AS measure, q_len AS v FROM firsts UNION ALL SELECT row_id, 'a_len', a_len FROM firsts),
boxes AS (SELECT measure, {box("v")} FROM lengths GROUP BY measure)"""

_PAIR_COLUMN_TYPES = {
    "row_id": "bigint",
    "question": "string",
    "answer": "string",
    "topic": "string",
    "asked_month": "bigint",
    "rating": "double",
    "collected_at": "timestamp",
}


def _describe_measures(table: str, *measures: str) -> str:
    return " UNION ALL ".join(
        f"""SELECT '{measure}' AS measure, count(*) AS n, avg(v) AS mean, stddev_samp(v) AS std,
            min(v) AS min_value, {quartiles("v")}, max(v) AS max_value
        FROM (SELECT {measure}::DOUBLE AS v FROM {table}) WHERE isfinite(v)"""
        for measure in measures
    )


PROFILE_QA = f"WITH {DEDUPLICATED_PAIRS_CTE} " + " UNION ALL ".join(
    f"""SELECT '{text_col}' AS field, (SELECT count(*) FROM qa_pairs) AS n_rows,
        (SELECT count(*) FROM qa_pairs WHERE {text_col} IS NULL) AS n_null,
        (SELECT count(*) FROM (FROM qa_pairs QUALIFY count(*) OVER (PARTITION BY question) > 1)) AS n_repeated,
        count(*) AS n_kept, avg({length_col}) AS mean, stddev_samp({length_col}) AS std, min({length_col}) AS min_len,
        {quartiles(length_col)}, max({length_col}) AS max_len, first(row_id ORDER BY {length_col} DESC, row_id) AS longest_row_id
    FROM firsts"""
    for text_col, length_col in (("question", "q_len"), ("answer", "a_len"))
)

TABLE_SHAPE = "SELECT count(*) AS n_rows, (SELECT count(*) FROM (DESCRIBE qa_pairs))::INT AS n_columns FROM qa_pairs"

COLUMN_PROFILE = f"WITH {DEDUPLICATED_PAIRS_CTE} " + " UNION ALL ".join(
    f"""SELECT '{stage}' AS stage, '{column}' AS column_name, {position} AS position,
        {len(_PAIR_COLUMN_TYPES)} AS n_columns, '{data_type}' AS data_type, count(*) AS n_rows,
        count(*) FILTER ({column} IS NULL OR {f"isnan({column})" if data_type == "double" else "false"}) AS n_missing,
        n_rows - n_missing AS n_present
    FROM {table}"""
    for stage, table in (("raw", "qa_pairs"), ("deduplicated", "firsts"))
    for position, (column, data_type) in enumerate(_PAIR_COLUMN_TYPES.items())
)

HEAD_ROWS = f"""
SELECT row_id, (row_number() OVER (ORDER BY row_id) - 1)::INT AS position, question, answer, topic,
    {MONTH_TEXT} AS month_text
FROM qa_pairs ORDER BY row_id LIMIT 5
"""

MIDDLE_ROW = """
SELECT row_id, question, answer FROM qa_pairs QUALIFY row_number() OVER (ORDER BY row_id) - 1 = count(*) OVER () // 2
"""

DUPLICATE_ROWS = """
SELECT row_id, question, answer, count(*) OVER copies AS n_copies, min(row_id) OVER copies AS first_row_id
FROM qa_pairs WINDOW copies AS (PARTITION BY question) QUALIFY n_copies > 1
"""

DESCRIBE_LENGTHS = (
    f"WITH {DEDUPLICATED_PAIRS_CTE} {_describe_measures('firsts', 'q_len', 'a_len')}"
)

DESCRIBE_PREPARED = f"WITH {MEASURE_FIRST_CTES} {_describe_measures('filtered', 'q_len', 'a_len', 'rating')}"

LENGTH_FENCES = f"WITH {_LENGTHS_CTES} SELECT * FROM boxes"

LENGTH_HISTOGRAM = f"""
WITH {_LENGTHS_CTES},
ranges AS (
    SELECT measure, CASE WHEN min(v) = max(v) THEN 0.5 ELSE 0 END::DOUBLE AS margin,
        min(v) - margin AS lo, max(v) + margin AS hi
    FROM lengths GROUP BY measure),
bins AS (
    SELECT measure, bin::INT AS bin, lo + bin * ((hi - lo) / 30) AS bin_low,
        CASE WHEN bin = 29 THEN hi ELSE lo + (bin + 1) * ((hi - lo) / 30) END AS bin_high
    FROM (SELECT *, unnest(range(30)) AS bin FROM ranges))
SELECT measure, bin, bin_low, bin_high, count(*) FILTER (v >= bin_low AND (v < bin_high OR bin = 29)) AS n
FROM bins JOIN lengths USING (measure) GROUP BY ALL
"""

LENGTH_KDE = f"""
WITH {_LENGTHS_CTES},
shapes AS (
    SELECT measure, count(*) AS n, min(v) AS lo, max(v) AS hi, stddev_samp(v) * pow(count(*), -0.2) AS h
    FROM lengths GROUP BY measure HAVING hi > lo),
grid AS (SELECT *, lo + point * (hi - lo) / 199 AS x FROM (SELECT *, unnest(range(200)) AS point FROM shapes)),
curves AS (
    SELECT measure, point, x, n * (hi - lo) / 30 AS area,
        sum(exp(-pow((x - v) / h, 2) / 2) / (n * h * sqrt(2 * pi()))) AS estimate
    FROM grid JOIN lengths USING (measure) GROUP BY 1, 2, 3, 4)
SELECT measure, point::INT AS point, x, CASE WHEN estimate < 1e-15 THEN 0 ELSE estimate END AS density,
    density * area AS scaled
FROM curves
"""

BOXPLOT_STATS = f"""
WITH {_LENGTHS_CTES},
staged AS (
    SELECT measure, 'raw' AS stage, v::DOUBLE AS v FROM lengths
    UNION ALL
    SELECT measure, 'clipped', least(greatest(v, lower_fence), upper_fence) FROM lengths JOIN boxes USING (measure)),
stage_boxes AS (SELECT measure, stage, {box("v")} FROM staged GROUP BY measure, stage)
SELECT stage_boxes.*,
    min(least(v, q1)) FILTER (v >= lower_fence) AS whisker_low,
    max(greatest(v, q3)) FILTER (v <= upper_fence) AS whisker_high,
    count(*) FILTER (v < lower_fence) AS n_below, count(*) FILTER (v > upper_fence) AS n_above
FROM stage_boxes JOIN staged USING (measure, stage) GROUP BY ALL
"""

LENGTH_OUTLIERS = f"""
WITH {_LENGTHS_CTES}
SELECT row_id, measure, v AS n_words, CASE WHEN v < lower_fence THEN 'low' ELSE 'high' END AS side,
    CASE WHEN v < lower_fence THEN lower_fence ELSE upper_fence END AS fence
FROM lengths JOIN boxes USING (measure) WHERE v < lower_fence OR v > upper_fence
"""

SHORT_ANSWERS = f"""
WITH {DEDUPLICATED_PAIRS_CTE}
SELECT * FROM (SELECT row_id, question, answer, {clip_to_fences("a_len", "firsts")} AS a_len FROM firsts) WHERE a_len < 3
"""

LONGEST_ROWS = f"""
WITH {_LENGTHS_CTES}
SELECT measure, row_id, question, answer, topic, q_len, a_len FROM lengths JOIN firsts USING (row_id)
QUALIFY row_number() OVER (PARTITION BY measure ORDER BY v DESC, row_id) = 1
"""

LONGEST_PUBLISHED_ANSWER = f"""
SELECT pair_id, split_name, question, answer,
    coalesce({words("question")}, 1) AS q_len, coalesce({words("answer")}, 1) AS a_len
FROM qa_dataset ORDER BY a_len DESC, pair_id LIMIT 1
"""

APPROX_FREQUENT_QUESTIONS = """
SELECT question, count(*) AS n_estimate FROM qa_pairs WHERE question IS NOT NULL
GROUP BY question HAVING count(*) >= 0.002 * (SELECT count(question) FROM qa_pairs)
"""

#: The values whose quartiles `approx_length_fences` estimates.
MEASURED_VALUES = f"""
SELECT * FROM (
    SELECT 'q_len' AS measure, {words("question")}::DOUBLE AS value FROM qa_pairs
    UNION ALL SELECT 'a_len', {words("answer")} FROM qa_pairs
    UNION ALL SELECT 'rating', rating FROM qa_pairs)
WHERE isfinite(value)
"""

#: The exact counts that `approx_distinct_questions` estimates.
DISTINCT_QUESTIONS = """
SELECT 'topic' AS scope, coalesce(topic, '') AS topic, count(*) AS n_rows, count(DISTINCT question) AS n_questions
FROM qa_pairs WHERE question IS NOT NULL GROUP BY 2
UNION ALL SELECT 'all', '', count(question), count(DISTINCT question) FROM qa_pairs
"""
