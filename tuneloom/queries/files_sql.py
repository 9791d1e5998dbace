"""DuckDB SQL equivalents of `tuneloom.queries.files`."""

from tuneloom.queries.common_sql import (
    CLEAN_FIRST_CTES,
    CSV_RECORDS_CTES,
    DATASET_PAIRS,
    messages,
    rendered,
    spaced,
    words,
)

SCAN_PARQUET_IN_ORDER = """
SELECT row_id, row_number() OVER (ORDER BY row_id) - 1 AS position, question, answer FROM qa_pairs
"""

SCAN_CSV = f"WITH {CSV_RECORDS_CTES} SELECT * FROM records"

SCAN_DATASET_DIR = "SELECT pair_id, split_name, question, answer FROM qa_dataset"

CSV_ROUND_TRIP = """
SELECT row_id, nullif(question, '') AS question, nullif(answer, '') AS answer, nullif(topic, '') AS topic
FROM qa_pairs
"""

EXPORT_CLEAN_CSV = f"""
WITH {CLEAN_FIRST_CTES}
SELECT row_id, nullif(question, '') AS question, nullif(answer, '') AS answer, nullif(topic, '') AS topic,
    month_text AS asked_month
FROM prepared
"""

EXPORT_MESSAGES = (
    f"SELECT {messages('question', 'answer')} AS messages FROM {DATASET_PAIRS}"
)

EXPORT_PROMPT_RESPONSE = "SELECT question AS prompt, answer AS response FROM qa_dataset"

#: `export_splits` without the random split assignment.
EXPORTED_TEXTS = f"SELECT pair_id, question, answer, text FROM {rendered('qa_dataset')}"

MAP_ROWS = f"""
SELECT *, question || chr(10) || answer AS joined, {words("joined")} AS n_words
FROM (SELECT pair_id, question, {spaced("answer")} AS answer FROM qa_dataset)
"""
