"""File I/O queries. Queries that write a dataset read it back and return the result."""

from pyspark.sql import DataFrame, SparkSession

from tuneloom.functions.chat import MESSAGES_TYPE
from tuneloom.functions.text import WHITESPACE
from tuneloom.operators.mapping import apply_to_rows, apply_to_values
from tuneloom.plans.datasets import DatasetSettings
from tuneloom.plans.recipes import run_main_recipe
from tuneloom.runtime.scratch import scratch_path
from tuneloom.sources.csv import read_csv, write_csv
from tuneloom.sources.csv_records import parse_records, rejected_records
from tuneloom.sources.dataset_folder import read_dataset_folder, write_dataset_folder
from tuneloom.sources.jsonl import (
    read_jsonl,
    write_jsonl,
    write_messages,
    write_prompt_response,
)
from tuneloom.sources.parquet import (
    read_in_order,
    read_raw_pairs,
    write_in_order,
    write_parquet,
)
from tuneloom.sources.tables import (
    PAIR_PERIODS,
    read_repartitioned_table,
    read_table,
    table_path,
)


def scan_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all rows and columns of the raw pairs, using the schema stored in the Parquet files."""
    return read_raw_pairs(spark, table_path(data_dir, "qa_pairs"))


def scan_parquet_in_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw pairs as sorted Parquet files, and recover each row's position from the files alone."""
    output_dir = scratch_path(spark, "ordered")
    write_in_order(read_table(spark, data_dir, "qa_pairs"), output_dir, "row_id")
    return read_in_order(spark, output_dir).select(
        "row_id", "position", "question", "answer"
    )


def scan_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate raw CSV records against the two-column schema, and quarantine malformed records."""
    parsed = parse_records(read_repartitioned_table(spark, data_dir, "csv_records"))
    write_parquet(
        rejected_records(parsed.filter("status = 'bad'")),
        scratch_path(spark, "quarantine"),
    )
    return parsed.select("record_id", "file_name", "status", "question", "answer")


def scan_dataset_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dataset as a directory of splits, and read all splits back as one DataFrame."""
    output_dir = scratch_path(spark, "dataset")
    write_dataset_folder(read_table(spark, data_dir, "qa_dataset"), output_dir)
    return read_dataset_folder(spark, output_dir).select(
        "pair_id", "split_name", "question", "answer"
    )


def csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write raw pairs as CSV and read them back, to verify that the round trip is lossless."""
    pairs = read_table(spark, data_dir, "qa_pairs").select(
        "row_id", "question", "answer", "topic"
    )
    return _write_and_read_csv(pairs)


def export_clean_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the main recipe's cleaned table as CSV."""
    cleaned_pairs = run_main_recipe(
        read_table(spark, data_dir, "qa_pairs"), PAIR_PERIODS
    )
    return _write_and_read_csv(cleaned_pairs).select(
        "row_id", "question", "answer", "topic", "asked_month"
    )


def export_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export dataset pairs with a non-null question and answer as JSONL chat messages."""
    output_dir = scratch_path(spark, "messages")
    write_messages(
        read_table(spark, data_dir, "qa_dataset").dropna(subset=["question", "answer"]),
        output_dir,
    )
    return read_jsonl(spark, output_dir, f"messages {MESSAGES_TYPE}")


def export_prompt_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the dataset as JSONL prompt/response records."""
    output_dir = scratch_path(spark, "prompts")
    write_prompt_response(read_table(spark, data_dir, "qa_dataset"), output_dir)
    return read_jsonl(spark, output_dir, "prompt string, response string")


def export_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split and render the dataset, and export it as JSONL partitioned by split."""
    rendered = DatasetSettings().split_and_render(
        read_table(spark, data_dir, "qa_dataset"), "pair_id"
    )
    df = rendered.select("pair_id", "question", "answer", "text", "split")
    output_dir = scratch_path(spark, "splits")
    write_jsonl(df, output_dir, partition_by="split")
    return read_jsonl(spark, output_dir, df.schema)


def map_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply two plain Python functions to the dataset: one to each answer, then one to each row."""

    def flatten_newlines(answer: str) -> str:
        return answer.replace("\n", " ").strip(WHITESPACE)

    def concat_and_count_words(pair: dict) -> dict:
        if pair["question"] is None or pair["answer"] is None:
            return {}
        text = f"{pair['question']}\n{pair['answer']}"
        return {"joined": text, "n_words": len(text.split())}

    pairs = read_repartitioned_table(spark, data_dir, "qa_dataset").select(
        "pair_id", "question", "answer"
    )
    pairs = apply_to_values(pairs, "answer", flatten_newlines, "string")
    return apply_to_rows(pairs, concat_and_count_words, "joined string, n_words bigint")


def _write_and_read_csv(df: DataFrame) -> DataFrame:
    output_dir = scratch_path(df.sparkSession, "csv")
    write_csv(df, output_dir)
    return read_csv(df.sparkSession, output_dir, df.schema)
