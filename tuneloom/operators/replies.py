"""Analysis of stored model output: replies, their lengths, and changes after fine-tuning."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, max_by, struct, when

from tuneloom.defaults import REPLY_MARKER, SHORT_ANSWER_WORDS
from tuneloom.functions.chat import last_reply
from tuneloom.functions.numbers import QUARTILES
from tuneloom.functions.text import word_count
from tuneloom.operators.distributions import count_rows_where, summarize
from tuneloom.operators.quantiles import value_counts


def compare_model_replies(
    decoded: DataFrame,
    before: str = "base",
    after: str = "tuned",
    marker: str = REPLY_MARKER,
) -> DataFrame:
    """Return two models' latest replies to each prompt, with their word counts and whether they match."""

    def get_latest_reply(model: str) -> Column:
        recency = when(col("model_name") == model, struct("finished_at", "output_id"))
        return max_by("reply", recency).alias(f"{model}_reply")

    valid_outputs = decoded.filter(
        col("output_ids").isNotNull() & col("model_name").isin(before, after)
    )
    replies = valid_outputs.withColumn("reply", last_reply("decoded", marker))
    word_counts = {
        f"{model}_words": word_count(f"{model}_reply") for model in (before, after)
    }
    return (
        replies.groupBy("prompt_id")
        .agg(get_latest_reply(before), get_latest_reply(after))
        .withColumns(
            {
                **word_counts,
                "same_reply": col(f"{before}_reply") == col(f"{after}_reply"),
            }
        )
    )


def profile_replies(decoded: DataFrame, marker: str = REPLY_MARKER) -> DataFrame:
    """Compute exact word-count statistics of each model's replies. Duplicate outputs are counted once."""
    lengths = (
        decoded.filter(col("output_ids").isNotNull())
        .select(
            "output_id",
            "model_name",
            word_count(last_reply("decoded", marker)).alias("value"),
        )
        .distinct()
    )
    n_short = count_rows_where(col("value") <= SHORT_ANSWER_WORDS).alias("n_short")
    return (
        summarize(value_counts(lengths, ["model_name"]), ["model_name"], n_short)
        .withColumnsRenamed({"n": "n_replies", "max_value": "max_words"})
        .select(
            "model_name", "n_replies", "n_short", "mean", "std", *QUARTILES, "max_words"
        )
    )
