"""DuckDB SQL equivalents of the loss queries in `tuneloom.queries.models`."""

from tuneloom.queries.common_sql import (
    CSV_RECORDS_CTES,
    DATASET_PAIRS,
    rendered,
    tokens,
)

_TOKEN_ROWS = """(
    SELECT example_id, unnest(input_ids) AS token_id, generate_subscripts(input_ids, 1) AS place FROM token_rows)"""


def _build_token_loss_ctes(token_table: str, key: str) -> str:
    """Build the `scored` CTE: each model's loss (`nll`) per token after truncation, skipping each example's first."""
    return f"""models AS (SELECT list(DISTINCT model_name) AS names FROM model_weights),
    excess AS (
        SELECT model_name, prev_id, sum(exp(logit) - 1) AS above_uniform FROM model_weights
        WHERE next_id IN (SELECT token_id FROM token_vocab) GROUP BY model_name, prev_id),
    pairs AS (
        SELECT *, token_id AS next_id, lag(token_id) OVER (PARTITION BY {key} ORDER BY place) AS prev_id
        FROM {token_table} WHERE place <= 1024 QUALIFY prev_id IS NOT NULL),
    scored AS (
        SELECT *, ln((SELECT count(*) FROM token_vocab) + coalesce(above_uniform, 0)) - coalesce(logit, 0) AS nll
        FROM {_explode_by_model("pairs")} LEFT JOIN excess USING (model_name, prev_id)
        LEFT JOIN model_weights USING (model_name, prev_id, next_id))"""


def _explode_by_model(table: str) -> str:
    return f"(SELECT *, unnest((SELECT names FROM models)) AS model_name FROM {table})"


EVALUATE_MODELS = f"""
WITH {CSV_RECORDS_CTES}, {_build_token_loss_ctes(tokens(rendered("csv_pairs"), "record_id"), "record_id")}
SELECT model_name, (SELECT count(*) FROM csv_pairs) AS n_examples, count(nll) AS n_targets, avg(nll) AS eval_loss
FROM (SELECT unnest(names) AS model_name FROM models) LEFT JOIN scored USING (model_name) GROUP BY model_name
"""

SPLIT_LOSSES = f"""
WITH {_build_token_loss_ctes(_TOKEN_ROWS, "example_id")}
SELECT model_name, split_name, count(DISTINCT example_id) AS n_examples, count(nll) AS n_targets,
    avg(nll) AS eval_loss
FROM {_explode_by_model("token_rows")} LEFT JOIN scored USING (example_id, model_name) GROUP BY model_name, split_name
"""

EXAMPLE_LOSSES = f"""
WITH {_build_token_loss_ctes(_TOKEN_ROWS, "example_id")}
SELECT example_id, model_name, count(scored.nll)::INT AS n_targets, coalesce(sum(scored.nll), 0) AS nll,
    avg(scored.nll) AS mean_loss
FROM {_explode_by_model("token_rows")} LEFT JOIN scored USING (example_id, model_name) GROUP BY example_id, model_name
"""

RESPONSE_ONLY_LOSS = f"""
WITH texts AS {rendered(DATASET_PAIRS)}, {_build_token_loss_ctes(tokens("texts", "pair_id"), "pair_id")}
SELECT model_name, split_name, count(DISTINCT pair_id) AS n_examples,
    count(*) FILTER (start >= answer_start) AS n_targets, avg(nll) FILTER (start >= answer_start) AS eval_loss
FROM texts JOIN scored USING (pair_id) GROUP BY model_name, split_name
"""
