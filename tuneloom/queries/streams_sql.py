"""DuckDB SQL that reproduces the final results of `tuneloom.queries.streams`."""

from tuneloom.queries.common_sql import (
    ANSWER_LABEL,
    CSV_RECORDS_CTES,
    IS_COMPLETE,
    clip_to_fences,
    clean_text,
    truncated_list_agg,
    messages,
    rendered,
    tokens,
    words,
)
from tuneloom.queries.training_logs_sql import LOSS_CURVES, RUN_STATUS_CTES

STREAM_DEDUP_QUESTIONS = """
SELECT row_id, question, answer, count(*) OVER (PARTITION BY question) AS n_seen
FROM qa_pairs QUALIFY row_number() OVER (PARTITION BY question ORDER BY row_id) = 1
"""

STREAM_CHAT_EXPORT = f"""
WITH training AS (SELECT {words("answer")} AS a_len FROM qa_dataset WHERE split_name = 'train'),
chats AS (
    SELECT row_id, {words(clean_text("answer"))} AS a_len, {messages(clean_text("question"), clean_text("answer"))} AS messages
    FROM qa_pairs WHERE {IS_COMPLETE})
SELECT * FROM (SELECT * REPLACE ({clip_to_fences("a_len", "training")} AS a_len) FROM chats) WHERE a_len > 3
"""

STREAM_CSV_TO_TOKENS = f"""
WITH {CSV_RECORDS_CTES}, texts AS {rendered("csv_pairs")}
SELECT record_id, count(*)::INT AS n_tokens, {truncated_list_agg("token_id")} AS input_ids, {truncated_list_agg(ANSWER_LABEL)} AS labels
FROM texts JOIN {tokens("texts", "record_id")} USING (record_id) GROUP BY record_id
"""

STREAM_INTAKE_PROFILE = f"""
SELECT make_timestamp(epoch_us(collected_at))::DATE AS day, count(*) AS n_rows,
    count(*) FILTER (NOT {IS_COMPLETE}) AS n_incomplete, count(*) FILTER ({words("answer")} <= 3) AS n_short,
    avg({words("answer")}) AS mean_words, max({words("answer")}) AS max_words
FROM qa_pairs WHERE collected_at IS NOT NULL GROUP BY 1
"""

STREAM_LOSS_CURVES = LOSS_CURVES

STREAM_EARLY_STOP = f"WITH {RUN_STATUS_CTES} SELECT run_id, n_evals, stop_step, best_step, best_eval_loss FROM status"
