"""DuckDB reference queries for `tuneloom.queries.chats`."""

from tuneloom.queries.common_sql import (
    BOS_TOKEN,
    body,
    header,
    messages,
    prompt,
    quartiles,
    rendered,
    trim_whitespace,
    words,
)

_DECODED_CTES = f"""outputs AS (SELECT DISTINCT * FROM model_outputs),
ids AS (SELECT output_id, unnest(output_ids) AS token_id, generate_subscripts(output_ids, 1) AS place FROM outputs),
texts AS (
    SELECT output_id, coalesce(string_agg(piece, '' ORDER BY place) FILTER (NOT is_special), '') AS decoded,
        (count(*) FILTER (is_special))::INT AS n_special, (count(token_id) - count(piece))::INT AS n_unknown
    FROM outputs LEFT JOIN ids USING (output_id) LEFT JOIN token_vocab USING (token_id)
    WHERE output_ids IS NOT NULL GROUP BY output_id),
replies AS (
    SELECT *, string_split(decoded, 'assistant') AS parts, {trim_whitespace("parts[-1]")} AS last_reply
    FROM outputs LEFT JOIN texts USING (output_id))"""

BUILD_MESSAGES = (
    f"SELECT pair_id, {messages('question', 'answer')} AS messages FROM qa_dataset"
)

RENDER_CHAT = f"SELECT pair_id, {messages('question', 'answer')} AS messages, text FROM {rendered('qa_dataset')}"

RENDERED_ROW_AT = f"SELECT pair_id, text FROM {rendered('qa_dataset')} ORDER BY pair_id LIMIT 1 OFFSET 3"

RENDER_CONVERSATIONS = f"""
SELECT conv_id, count(*) AS n_messages,
    CASE WHEN bool_and(turn IS NOT NULL AND role IS NOT NULL AND text IS NOT NULL)
        THEN {BOS_TOKEN} || string_agg({header("role")} || {body("text")}, '' ORDER BY turn, role, text) END AS rendered
FROM conversations GROUP BY conv_id
"""

RENDER_CONVERSATION_PARTS = f"""
SELECT conv_id, part_no, count(*) AS n_messages,
    CASE WHEN bool_and(turn IS NOT NULL AND role IS NOT NULL AND text IS NOT NULL)
        THEN if(part_no = 0, {BOS_TOKEN}, '')
            || string_agg({header("role")} || {body("text")}, '' ORDER BY turn, role, text) END AS rendered
FROM (
    SELECT *, (row_number() OVER (
        PARTITION BY conv_id ORDER BY turn NULLS FIRST, role NULLS FIRST, text NULLS FIRST) - 1) // 100 AS part_no
    FROM conversations
) GROUP BY conv_id, part_no
"""

RENDER_GENERATION_PROMPT = f"""
SELECT DISTINCT request_id, {prompt("coalesce(instruction, '')", "user_input")} AS prompt FROM chat_requests
"""

DECODE_TOKENS = (
    f"WITH {_DECODED_CTES} SELECT output_id, decoded, n_special, n_unknown FROM replies"
)

EXTRACT_REPLIES = f"""
WITH {_DECODED_CTES} SELECT output_id, (len(parts) - 1)::INT AS n_markers, last_reply, parts[2] AS first_reply FROM replies
"""

LAST_REPLIES = (
    f"WITH {_DECODED_CTES} SELECT output_id, last_reply AS reply FROM replies"
)

FIRST_REPLIES = f"WITH {_DECODED_CTES} SELECT output_id, parts[2] AS reply FROM replies"

COMPARE_REPLIES = f"""
WITH {_DECODED_CTES},
latest AS (
    SELECT * FROM replies WHERE output_ids IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY prompt_id, model_name ORDER BY finished_at DESC, output_id DESC) = 1)
SELECT prompt_id, base_reply, tuned_reply, {words("base_reply")} AS base_words, {words("tuned_reply")} AS tuned_words,
    base_reply = tuned_reply AS same_reply
FROM (SELECT prompt_id, last_reply AS base_reply FROM latest WHERE model_name = 'base')
FULL JOIN (SELECT prompt_id, last_reply AS tuned_reply FROM latest WHERE model_name = 'tuned') USING (prompt_id)
"""

REPLY_LENGTH_STATS = f"""
WITH {_DECODED_CTES}
SELECT model_name, count(*) AS n_replies, count(*) FILTER (n <= 3) AS n_short, avg(n) AS mean, stddev_samp(n) AS std,
    {quartiles("n")}, max(n) AS max_words
FROM (SELECT model_name, {words("last_reply")} AS n FROM replies WHERE output_ids IS NOT NULL) GROUP BY model_name
"""
