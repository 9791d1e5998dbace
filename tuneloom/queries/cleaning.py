"""Queries that run each step of the preprocessing recipes in isolation."""

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tuneloom.functions.text import (
    newlines_to_space,
    remove_newlines,
    strip_tags,
    word_count,
)
from tuneloom.operators import cleaning
from tuneloom.operators.clipper import FenceClipper, FenceClipperModel
from tuneloom.operators.clipping import clip_lengths, fit_fences
from tuneloom.operators.duplicates import deduplicate_keep_first
from tuneloom.operators.profiling import (
    LENGTH_COLUMN_BY_FIELD,
    LENGTH_COLUMNS,
    first_row_lengths,
)
from tuneloom.runtime.scratch import checkpoint, scratch_path
from tuneloom.sources.tables import PAIR_PERIODS, read_repartitioned_table, read_table


def columns_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast every column of the raw pairs to string, except the ordering key."""
    return cleaning.cast_to_text(read_table(spark, data_dir, "qa_pairs"))


def months_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the period column of the raw pairs as a string, leaving other column types unchanged."""
    pairs = read_table(spark, data_dir, "qa_pairs").select(
        "row_id", "asked_month", "rating"
    )
    return cleaning.periods_to_text(pairs, PAIR_PERIODS)


def pair_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the metadata columns of the raw pairs. Column pruning means they are never read."""
    return read_table(spark, data_dir, "qa_pairs").drop(
        "topic", "asked_month", "rating", "collected_at"
    )


def complete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the raw pairs that have a null or NaN in any column."""
    complete = cleaning.drop_incomplete(read_table(spark, data_dir, "qa_pairs"))
    return complete.select("row_id", "question", "answer", "topic")


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate on the exact question, keeping the first row, with no other cleaning."""
    return deduplicate_keep_first(
        read_table(spark, data_dir, "qa_pairs").select(
            "row_id", "question", "answer", "topic"
        )
    )


def answers_without_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip tags from each raw answer."""
    return read_table(spark, data_dir, "qa_pairs").select(
        "row_id", strip_tags("answer").alias("answer")
    )


def answers_on_one_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace newlines with spaces in each raw answer and trim the result."""
    return read_table(spark, data_dir, "qa_pairs").select(
        "row_id", newlines_to_space("answer").alias("answer")
    )


def texts_without_newlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove newlines from all string columns of the raw pairs and trim the results."""
    pairs = read_table(spark, data_dir, "qa_pairs").select(
        "row_id", "question", "answer", "topic"
    )
    return cleaning.map_text_columns(pairs, remove_newlines)


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each raw question and answer."""
    counts = [
        word_count(field).alias(length_column)
        for field, length_column in LENGTH_COLUMN_BY_FIELD.items()
    ]
    return read_repartitioned_table(spark, data_dir, "qa_pairs").select(
        "row_id", *counts
    )


def clean_page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip tags from web pages, apply each recipe's newline handling and count the remaining words."""
    stripped = read_repartitioned_table(spark, data_dir, "pages").select(
        "page_id", strip_tags("html").alias("text")
    )
    cleaned = stripped.select(
        "page_id",
        newlines_to_space("text").alias("spaced"),
        remove_newlines("text").alias("glued"),
    )
    return cleaned.withColumns(
        {"spaced_words": word_count("spaced"), "glued_words": word_count("glued")}
    )


def long_enough_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated pairs whose clipped answer length exceeds three words."""
    lengths = checkpoint(
        first_row_lengths(read_repartitioned_table(spark, data_dir, "qa_pairs")).select(
            "row_id", "a_len"
        )
    )
    return cleaning.filter_longer_than(clip_lengths(lengths, ["a_len"]))


def clip_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip the lengths and rating of every raw pair to per-column IQR fences."""
    counts = [
        word_count(field).alias(length_column)
        for field, length_column in LENGTH_COLUMN_BY_FIELD.items()
    ]
    metrics = checkpoint(
        read_repartitioned_table(spark, data_dir, "qa_pairs").select(
            "row_id", *counts, "rating"
        )
    )
    aliases = {"q_len": "q_clipped", "a_len": "a_clipped", "rating": "rating_clipped"}
    fences = fit_fences(metrics, list(aliases))
    return metrics.select(
        "row_id",
        *LENGTH_COLUMNS,
        *[fences[name].clamp(name).alias(aliases[name]) for name in aliases]
    )


def clipper_fit_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit answer-length fences on the training split, then save the model, reload it and apply it to all splits."""
    pairs = read_repartitioned_table(spark, data_dir, "qa_dataset")
    lengths = checkpoint(
        pairs.select("pair_id", "split_name", word_count("answer").alias("a_len"))
    )
    clipper = FenceClipper(inputCols=["a_len"], outputCols=["a_clipped"])
    path = scratch_path(spark, "clipper")
    clipper.fit(lengths.filter(col("split_name") == "train")).write().session(
        spark
    ).save(path)

    model = FenceClipperModel.read().session(spark).load(path)
    lower, upper = model.fences["a_len"].columns()
    return model.transform(
        lengths.withColumns({"lower_fence": lower, "upper_fence": upper})
    )


def clipped_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip reader ratings using `FenceClipper` as a stage in a `pyspark.ml` pipeline."""
    ratings = read_table(spark, data_dir, "qa_pairs").select("row_id", "rating")
    clipper = FenceClipper(inputCols=["rating"], outputCols=["rating_clipped"])
    return Pipeline(stages=[clipper]).fit(ratings).transform(ratings)
