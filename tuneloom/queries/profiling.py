"""Queries that profile the raw pairs to inform cleaning decisions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from tuneloom.functions.numbers import compute_iqr_fences
from tuneloom.functions.periods import format_period
from tuneloom.functions.text import word_count
from tuneloom.operators import distributions, ordering, profiling, sketches
from tuneloom.operators.cleaning import filter_longer_than, filter_shorter_than
from tuneloom.operators.clipping import clip_lengths, fit_length_fences, outliers
from tuneloom.operators.duplicates import find_duplicate_rows
from tuneloom.operators.joins import broadcast_if_small
from tuneloom.operators.profiling import (
    LENGTH_COLUMN_BY_FIELD,
    LENGTH_COLUMNS,
    first_row_lengths,
    with_raw_lengths,
)
from tuneloom.operators.quantiles import describe, unpivot_finite_values
from tuneloom.runtime.scratch import checkpoint
from tuneloom.sources.parquet import read_raw_pairs, repartition_if_needed
from tuneloom.sources.tables import read_repartitioned_table, read_table, table_path


def profile_qa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row, null and duplicate counts and word-count statistics for questions and answers."""
    return profiling.profile_pairs(
        repartition_if_needed(read_raw_pairs(spark, table_path(data_dir, "qa_pairs")))
    )


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and columns of the raw table."""
    return profiling.shape(read_raw_pairs(spark, table_path(data_dir, "qa_pairs")))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each column's data type and missing-value count, before and after deduplicating by question."""
    return profiling.profile_columns(
        read_raw_pairs(spark, table_path(data_dir, "qa_pairs"))
    )


def head_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first five raw pairs, with the month formatted as a string."""
    first_rows = ordering.head(read_table(spark, data_dir, "qa_pairs"), "row_id")
    month = format_period("asked_month").alias("month_text")
    return first_rows.select("row_id", "position", "question", "answer", "topic", month)


def middle_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the middle raw pair by `row_id`, to spot-check data beyond the first rows."""
    pairs = read_table(spark, data_dir, "qa_pairs")
    return ordering.row_at(pairs, "row_id", pairs.count() // 2).select(
        "row_id", "question", "answer"
    )


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every row with a duplicated question, to show which answers deduplication would discard."""
    return find_duplicate_rows(
        read_table(spark, data_dir, "qa_pairs").select("row_id", "question", "answer")
    )


def describe_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize question and answer lengths before any clipping or filtering."""
    return describe(
        checkpoint(_read_deduplicated_lengths(spark, data_dir)), LENGTH_COLUMNS
    )


def describe_prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the clipped lengths and the ratings of the pairs that the notebook recipe keeps."""
    lengths = checkpoint(
        first_row_lengths(
            read_repartitioned_table(spark, data_dir, "qa_pairs"), carry=["rating"]
        )
    )
    return describe(
        filter_longer_than(clip_lengths(lengths, LENGTH_COLUMNS)),
        [*LENGTH_COLUMNS, "rating"],
    )


def length_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact quartiles and IQR fences used to clip question and answer lengths."""
    return (
        distributions.with_box_plot_stats(_compute_length_counts(spark, data_dir))
        .select("measure", *distributions.BOX_PLOT_COLUMNS)
        .distinct()
    )


def length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of question and answer lengths, each with 30 equal-width bins."""
    return distributions.histogram(_compute_length_counts(spark, data_dir))


def length_kde(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute kernel density estimates of question and answer lengths."""
    return distributions.density(_compute_length_counts(spark, data_dir))


def boxplot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for question and answer lengths, before and after clipping."""
    return distributions.box_plots(_compute_length_counts(spark, data_dir))


def length_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the question and answer lengths that fall outside their IQR fences."""
    lengths = checkpoint(_read_deduplicated_lengths(spark, data_dir))
    return outliers(
        lengths, fit_length_fences(lengths, LENGTH_COLUMNS)
    ).withColumnRenamed("value", "n_words")


def short_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the pairs whose clipped answer length is below three words."""
    lengths = checkpoint(
        _read_deduplicated_lengths(spark, data_dir).select("row_id", "a_len")
    )
    short_lengths = filter_shorter_than(clip_lengths(lengths, ["a_len"]))
    pairs = read_table(spark, data_dir, "qa_pairs").select(
        "row_id", "question", "answer"
    )
    return pairs.join(broadcast_if_small(short_lengths), "row_id")


def longest_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated pair with the longest question and the one with the longest answer."""
    pairs = read_table(spark, data_dir, "qa_pairs").select(
        "row_id", "question", "answer", "topic"
    )
    return with_raw_lengths(
        profiling.longest(
            pairs, _read_deduplicated_lengths(spark, data_dir), LENGTH_COLUMNS
        )
    )


def longest_published_answer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pair with the longest answer in the published dataset."""
    pairs = read_table(spark, data_dir, "qa_dataset")
    longest_pair = profiling.longest(
        pairs, with_raw_lengths(repartition_if_needed(pairs)), ["a_len"], key="pair_id"
    )
    return with_raw_lengths(longest_pair).drop("measure")


def approx_length_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles and IQR fences of lengths and ratings in one pass."""
    word_counts = {
        length_col: word_count(text_col)
        for text_col, length_col in LENGTH_COLUMN_BY_FIELD.items()
    }
    values = unpivot_finite_values(
        read_repartitioned_table(spark, data_dir, "qa_pairs").withColumns(word_counts),
        [*LENGTH_COLUMNS, "rating"],
    )
    return sketches.approx_quartiles(values, ["measure"]).withColumns(
        compute_iqr_fences()
    )


def approx_distinct_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct questions, per topic and overall."""
    pairs = read_table(spark, data_dir, "qa_pairs").fillna({"topic": ""})
    return sketches.approx_distinct(pairs, "question", by="topic").select(
        when(col("is_total"), "all").otherwise("topic").alias("scope"),
        coalesce("topic", lit("")).alias("topic"),
        "n_rows",
        col("n_distinct").alias("n_questions"),
    )


def approx_frequent_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find questions that appear in at least 0.2% of the rows, such as form placeholders."""
    frequent_questions = sketches.frequent_values(
        read_table(spark, data_dir, "qa_pairs"), "question"
    )
    return frequent_questions.withColumnRenamed("n", "n_estimate")


def _read_deduplicated_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    return first_row_lengths(read_repartitioned_table(spark, data_dir, "qa_pairs"))


def _compute_length_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return distributions.length_counts(
        _read_deduplicated_lengths(spark, data_dir), LENGTH_COLUMNS
    )
