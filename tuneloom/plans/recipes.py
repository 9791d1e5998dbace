"""The two preprocessing recipes that clean and filter raw pairs for training.

Both deduplicate on the exact raw question (keeping the first row), clip answer lengths to IQR fences and
keep rows whose clipped length exceeds three words. The main ("clean first") recipe drops incomplete rows
and counts words after cleaning. The second ("measure first") recipe keeps incomplete rows and counts words
in the raw text. Because the filter uses the clipped length, every answer passes if the lower fence is above
three, and none passes if the upper fence is three or less.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame

from tuneloom.functions.text import clean_text, remove_newlines, strip_tags, word_count
from tuneloom.operators.cleaning import (
    cast_to_text,
    drop_incomplete,
    filter_longer_than,
    map_text_columns,
    periods_to_text,
)
from tuneloom.operators.clipping import clip_lengths
from tuneloom.operators.duplicates import deduplicate_keep_first
from tuneloom.operators.profiling import LENGTH_COLUMNS, with_raw_lengths
from tuneloom.runtime.scratch import stage


def cleaned_length(text_column: str = "answer") -> Column:
    """Return the word count after `clean_text`. Only tags are stripped here, as no other step affects the count."""
    return word_count(strip_tags(text_column))


def run_main_recipe(
    raw_pairs: DataFrame, periods: Mapping[str, str] | None = None
) -> DataFrame:
    """Return the pairs retained by the main recipe, with every column except `row_id` cast to string and cleaned."""
    deduplicated = deduplicate_keep_first(drop_incomplete(raw_pairs))
    cleaned = map_text_columns(
        cast_to_text(periods_to_text(deduplicated, periods or {})), clean_text
    )
    with_lengths = stage(cleaned.withColumn("_words", word_count("answer")))
    return filter_longer_than(clip_lengths(with_lengths, ["_words"]), "_words").drop(
        "_words"
    )


def run_second_recipe(
    raw_pairs: DataFrame, periods: Mapping[str, str] | None = None
) -> DataFrame:
    """Return the pairs retained by the second recipe, lightly cleaned, with clipped `q_len` and `a_len`."""
    deduplicated = periods_to_text(deduplicate_keep_first(raw_pairs), periods or {})
    with_lengths = stage(apply_light_cleaning(with_raw_lengths(deduplicated)))
    return filter_longer_than(clip_lengths(with_lengths, LENGTH_COLUMNS))


def apply_light_cleaning(pairs: DataFrame) -> DataFrame:
    """Apply the second recipe's cleaning: strip tags from the answer only and newlines from all string columns."""
    return map_text_columns(
        pairs.withColumn("answer", strip_tags("answer")), remove_newlines
    )
