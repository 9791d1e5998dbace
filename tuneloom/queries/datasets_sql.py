"""DuckDB SQL equivalents of `tuneloom.queries.datasets`, excluding random splits and shuffle orders."""

from tuneloom.queries.chats_sql import RENDER_CONVERSATIONS, RENDER_GENERATION_PROMPT
from tuneloom.queries.common_sql import (
    ANSWER_LABEL,
    BOS_TOKEN,
    CLEAN_FIRST_CTES,
    CSV_RECORDS_CTES,
    DATASET_PAIRS,
    body,
    header,
    truncated_list_agg,
    rendered,
    tokens,
)

_EXAMPLES_CTE = """examples AS (
    SELECT example_id, split_name, input_ids[1:1024] AS ids, len(ids)::INT AS size,
        row_number() OVER (PARTITION BY split_name ORDER BY example_id) - 1 AS place
    FROM token_rows WHERE len(input_ids) > 0)"""

# Best-fit decreasing: each recursive step packs the next example of every group; `fills` holds the pack lengths.
_PACKING_CTES = f"""{_EXAMPLES_CTE},
queue AS MATERIALIZED (
    SELECT example_id, split_name, size, place // 1000 AS group_no,
        row_number() OVER (PARTITION BY split_name, place // 1000 ORDER BY size DESC, example_id) AS turn
    FROM examples),
filling(split_name, group_no, turn, pack_no, fills) AS (
    SELECT DISTINCT split_name, group_no, 0::BIGINT, 0, []::INT[] FROM queue
    UNION ALL
    SELECT split_name, group_no, turn, (chosen - 1)::INT,
        list_concat(fills[1:chosen - 1], [coalesce(fills[chosen], 0) + size], fills[chosen + 1:])
    FROM (
        SELECT queue.*, fills, coalesce(
            list_position(fills, list_max(list_filter(fills, lambda fill: fill + size <= 1024))),
            len(fills) + 1) AS chosen
        FROM filling JOIN queue ON queue.split_name = filling.split_name
            AND queue.group_no = filling.group_no AND queue.turn = filling.turn + 1)),
placed AS (SELECT example_id, group_no, turn, pack_no FROM queue JOIN filling USING (split_name, group_no, turn))"""


def _repeat_value(value: str, count: str) -> str:
    return f"list_transform(range({count}), lambda i: {value})"


#: `build_sft_dataset` without split and pack assignments.
CSV_EXAMPLES = f"""
WITH {CSV_RECORDS_CTES}, texts AS {rendered("csv_pairs")}
SELECT record_id, any_value(text) AS text, {truncated_list_agg("token_id")} AS input_ids
FROM texts JOIN {tokens("texts", "record_id")} USING (record_id) GROUP BY record_id
"""

#: `build_masked_dataset` without split assignments.
LABELLED_EXAMPLES = f"""
WITH texts AS {rendered(DATASET_PAIRS)}
SELECT pair_id, {truncated_list_agg("token_id")} AS input_ids, {truncated_list_agg("1")} AS attention_mask,
    {truncated_list_agg(ANSWER_LABEL)} AS labels, bool_or(place <= 1024 AND start >= answer_start) AS has_labels
FROM texts JOIN {tokens("texts", "pair_id")} USING (pair_id) GROUP BY pair_id
"""

#: `raw_to_shards` without split and pack assignments.
PREPARED_EXAMPLES = f"""
WITH {CLEAN_FIRST_CTES}, texts AS {rendered("(FROM prepared WHERE question <> '' AND answer <> '')")}
SELECT row_id, {truncated_list_agg("token_id")} AS input_ids FROM {tokens("texts", "row_id")} GROUP BY row_id
"""

TOKENIZE_TRUNCATE = f"""
WITH lists AS (
    SELECT pair_id, {truncated_list_agg("token_id")} AS input_ids, {truncated_list_agg("start")} AS starts,
        count(*)::INT AS n_tokens, count(*) > 1024 AS truncated
    FROM {tokens(rendered(DATASET_PAIRS), "pair_id")} GROUP BY pair_id)
SELECT pair_id, input_ids, starts, n_tokens, truncated FROM qa_dataset LEFT JOIN lists USING (pair_id)
"""

RESPONSE_ONLY_LABELS = f"""
WITH texts AS (SELECT conv_id, rendered AS text FROM ({RENDER_CONVERSATIONS}) WHERE rendered IS NOT NULL),
sized AS (SELECT *, length({header("role")} || {body("text")}) AS size FROM conversations),
offsets AS (
    SELECT conv_id, role, length({BOS_TOKEN}) - size
        + sum(size) OVER (PARTITION BY conv_id ORDER BY turn, role, text ROWS UNBOUNDED PRECEDING) AS header_start
    FROM sized),
switches AS (
    SELECT conv_id, role = 'assistant' AS responding,
        (header_start + CASE WHEN responding THEN length({header("role")}) ELSE 0 END)::INT AS start
    FROM offsets WHERE role IN ('user', 'assistant'))
SELECT conv_id, {truncated_list_agg("token_id")} AS input_ids,
    {truncated_list_agg("CASE WHEN responding THEN token_id ELSE -100 END")} AS labels,
    (count(*) FILTER (responding AND place <= 1024))::INT AS n_labels
FROM {tokens("texts", "conv_id")} ASOF LEFT JOIN switches USING (conv_id, start) GROUP BY conv_id
"""

TRUNCATION_REPORT = f"""
WITH texts AS {rendered(DATASET_PAIRS)}
SELECT split_name, count(DISTINCT pair_id) AS n_examples, count(*) AS n_tokens, max(place) AS max_tokens,
    count(*) FILTER (place = 1025) AS n_truncated, count(*) FILTER (place > 1024) AS n_tokens_lost,
    count(*) FILTER (place > 1024 AND start >= answer_start) AS n_answer_tokens_lost,
    n_examples - count(DISTINCT pair_id) FILTER (place <= 1024 AND start >= answer_start) AS n_unlabelled
FROM texts JOIN {tokens("texts", "pair_id")} USING (pair_id) GROUP BY split_name
"""

PAD_BATCHES = f"""
WITH {_EXAMPLES_CTE},
batched AS (SELECT *, max(size) OVER (PARTITION BY split_name, place // 4) - size AS gap FROM examples)
SELECT example_id, split_name, place // 4 AS batch_no, ids || {_repeat_value("0", "gap")} AS padded_ids,
    {_repeat_value("1", "size")} || {_repeat_value("0", "gap")} AS attention_mask
FROM batched
"""

ENCODE_PROMPT_BATCHES = f"""
WITH texts AS (SELECT request_id, prompt AS text FROM ({RENDER_GENERATION_PROMPT}) WHERE prompt IS NOT NULL),
lists AS (
    SELECT request_id, {truncated_list_agg("token_id")} AS ids, count(*) > 1024 AS truncated
    FROM {tokens("texts", "request_id")} GROUP BY request_id),
numbered AS (
    SELECT *, (row_number() OVER (ORDER BY requested_at, request_id) - 1) // 4 AS batch_no
    FROM lists JOIN (SELECT DISTINCT request_id, requested_at FROM chat_requests) USING (request_id)),
batched AS (SELECT *, max(len(ids)) OVER (PARTITION BY batch_no) - len(ids) AS gap FROM numbered)
SELECT request_id, batch_no, {_repeat_value("0", "gap")} || ids AS padded_ids,
    {_repeat_value("0", "gap")} || {_repeat_value("1", "len(ids)")} AS attention_mask, truncated
FROM batched
"""

PACK_SEQUENCES = f"""
WITH RECURSIVE {_PACKING_CTES}
SELECT split_name, group_no, pack_no, list(example_id ORDER BY turn) AS example_ids,
    list(size ORDER BY turn) AS seq_lengths, flatten(list(ids ORDER BY turn)) AS input_ids
FROM examples JOIN placed USING (example_id) GROUP BY split_name, group_no, pack_no
"""

PACKING_SAVINGS = f"""
WITH RECURSIVE {_PACKING_CTES},
batched AS (SELECT *, max(size) OVER (PARTITION BY split_name, place // 4) AS width FROM examples)
SELECT split_name, count(*) AS n_examples, sum(size)::BIGINT AS n_tokens, sum(width)::BIGINT AS padded_slots,
    count(DISTINCT (group_no, pack_no)) AS n_packs,
    n_tokens / padded_slots AS padded_fill, n_tokens / (1024 * n_packs) AS packed_fill,
    (n_examples + 15) // 16 AS padded_steps, (n_packs + 15) // 16 AS packed_steps
FROM batched JOIN placed USING (example_id) GROUP BY split_name
"""
