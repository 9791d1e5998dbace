"""Parse the JSON state files that a trainer saves with each checkpoint."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    forall,
    from_json,
    get,
    lit,
    max_by,
    posexplode,
    regexp_replace,
    struct,
    when,
    xxhash64,
)

STATE_SCHEMA = "log_history array<struct<step bigint, loss double, eval_loss double>>"

_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "true",
    "columnNameOfCorruptRecord": "problem",
}
_STRING = r'"(?:[^"\\]++|\\.)*+"'
# Literals that Spark's JSON parser accepts as numbers, but that a trainer never writes.
_QUOTED_NUMBER = r'(:\s*+)"(?:NaN|[+-]?Infinity|[+-]?INF)"'
_BARE_NUMBER = r"INF|\+Infinity"


def parse_states(states_df: DataFrame) -> DataFrame:
    """Add a `history` column with the `log_history` parsed from `state_json`, or null if the state is invalid.

    A state is valid if it is one complete JSON object whose `log_history` lists objects with an integer
    `step` and with losses that are absent, null or numeric. Unquoted NaN and Infinity count as numeric.
    """
    # The parser stops after the first value and ignores trailing content. Append the text's hash as a sentinel:
    # parsing it immediately after the state proves that the text was exactly one complete JSON value.
    sentinel = xxhash64("state_json").cast("string")
    sanitized_json = _sanitize_non_finite_numbers(col("state_json"))
    wrapped_json = concat(
        lit('{"items":['), sanitized_json, lit(',{"seal":"'), sentinel, lit('"}]}')
    )
    parsed = from_json(
        wrapped_json,
        f"items array<struct<{STATE_SCHEMA}, seal string>>, problem string",
        _OPTIONS,
    )
    history = get("_parsed.items", 0)["log_history"]
    is_valid = (
        col("_parsed.problem").isNull()
        & (get("_parsed.items", 1)["seal"] == sentinel)
        & forall(history, lambda entry: entry["step"].isNotNull())
    )
    return (
        states_df.withColumn("_parsed", parsed)
        .withColumn("history", when(is_valid, history))
        .drop("_parsed")
    )


def get_latest_log_entries(parsed_df: DataFrame) -> DataFrame:
    """Return one row per log entry in each run's latest valid state, with a zero-based `entry_no`."""
    latest_df = (
        parsed_df.filter(col("history").isNotNull())
        .groupBy("run_id")
        .agg(
            max_by(struct("state_id", "history"), struct("saved_at", "state_id")).alias(
                "state"
            )
        )
    )
    entries_df = latest_df.select(
        "run_id", "state.state_id", posexplode("state.history").alias("entry_no", "e")
    )
    return entries_df.select(
        "run_id", "entry_no", "state_id", "e.step", "e.loss", "e.eval_loss"
    )


def _sanitize_non_finite_numbers(text: Column) -> Column:
    """Replace quoted non-finite numbers with a placeholder string. Return null for unquoted INF or +Infinity."""
    needs_sanitizing = (
        text.contains('"NaN"') | text.contains("Infinity") | text.contains("INF")
    )
    has_invalid_literal = regexp_replace(text, _STRING, "").rlike(_BARE_NUMBER)
    return when(~needs_sanitizing, text).when(
        ~has_invalid_literal, regexp_replace(text, _QUOTED_NUMBER, '$1"text"')
    )
