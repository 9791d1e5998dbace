"""Data preparation jobs, and audits of the rows they keep and drop."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from tuneloom.functions.chat import build_qa_messages
from tuneloom.functions.periods import format_period
from tuneloom.plans import audit
from tuneloom.plans.deliveries import PreparedTable
from tuneloom.plans.prepare import prepare_chat_files, prepare_prompt_files
from tuneloom.runtime.scratch import scratch_path
from tuneloom.sources.tables import (
    PAIR_PERIODS,
    read_repartitioned_table,
    read_table,
    table_path,
)


def prepare_qa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert raw pairs into a cleaned CSV table and chat-format train and validation files."""
    source_path = table_path(data_dir, "qa_pairs")
    output_dir = scratch_path(spark, "prepared")
    prepared = prepare_chat_files(
        spark,
        source_path,
        f"{output_dir}/train",
        f"{output_dir}/val",
        f"{output_dir}/csv",
        PAIR_PERIODS,
    )
    messages = build_qa_messages("question", "answer").alias("messages")
    return prepared.pairs.select(
        "row_id", "question", "answer", "topic", "split", messages
    )


def prepare_qa_notebook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter pairs by raw text length, apply light cleaning, and export prompt/response files."""
    source_path = table_path(data_dir, "qa_pairs")
    output_dir = scratch_path(spark, "prepared")
    pairs = prepare_prompt_files(
        spark, source_path, f"{output_dir}/train", f"{output_dir}/val", PAIR_PERIODS
    ).pairs
    renamed = pairs.withColumnsRenamed(
        {"question": "prompt", "answer": "response", "asked_month": "month_text"}
    )
    return renamed.select(
        "row_id", "prompt", "response", "topic", "month_text", "q_len", "a_len", "split"
    )


def merge_qa_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the prepared table incrementally by merging one monthly batch at a time."""
    table = PreparedTable(spark, scratch_path(spark, "deliveries"))
    table.merge_by_month(read_table(spark, data_dir, "qa_pairs"))
    return table.read().select("row_id", "answer", "n_seen", "passes")


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows remaining after each stage of both recipes."""
    return audit.compute_funnel(read_repartitioned_table(spark, data_dir, "qa_pairs"))


def drop_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the main recipe keeps each raw row, with the reason for any dropped row."""
    return audit.classify_row_outcomes(
        read_repartitioned_table(spark, data_dir, "qa_pairs")
    )


def duplicates_after_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find prepared questions that become duplicates only after cleaning."""
    return audit.find_question_collisions(
        read_repartitioned_table(spark, data_dir, "qa_pairs")
    )


def compare_recipes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where the two recipes keep different rows or produce different text."""
    return audit.disagreements(read_repartitioned_table(spark, data_dir, "qa_pairs"))


def monthly_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the main recipe's row outcomes, grouped by `asked_month`."""
    month = coalesce(format_period("asked_month"), lit("unknown"))
    return audit.count_outcomes_by(
        read_repartitioned_table(spark, data_dir, "qa_pairs"), "month_text", month
    )


def topic_length_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare per-topic IQR fences for answer length with the global fences."""
    return audit.compute_topic_fences(
        read_repartitioned_table(spark, data_dir, "qa_pairs")
    )
