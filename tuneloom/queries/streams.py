"""Streaming queries that each process all available files of a table and then stop."""

from pyspark.sql import DataFrame, SparkSession

from tuneloom.operators.generation import ReplyGenerator
from tuneloom.queries.inputs import load_models, load_tokenizer
from tuneloom.runtime.scratch import scratch_path
from tuneloom.sources.parquet import repartition_if_needed
from tuneloom.sources.tables import (
    SCHEMAS,
    read_repartitioned_table,
    read_table,
    table_path,
)
from tuneloom.streaming import pairs, requests, training_logs
from tuneloom.streaming.runner import JobFolder, read_file_stream


def stream_dedup_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw pairs by question, keeping the lowest `row_id` regardless of arrival order."""
    return pairs.track_first_rows(
        _read_table_stream(spark, data_dir, "qa_pairs"), _create_job_folder(spark)
    ).wait()


def stream_chat_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append incoming pairs to chat files, filtered using outlier fences fitted on the training split."""
    fences = pairs.fit_answer_fences(
        read_repartitioned_table(spark, data_dir, "qa_dataset").filter(
            "split_name = 'train'"
        )
    )
    return pairs.export_chats(
        _read_repartitioned_stream(spark, data_dir, "qa_pairs"),
        _create_job_folder(spark),
        fences,
    ).wait()


def stream_csv_to_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize incoming CSV records into input IDs and labels."""
    records = _read_repartitioned_stream(spark, data_dir, "csv_records")
    return pairs.tokenize_records(
        records, _create_job_folder(spark), load_tokenizer(spark, data_dir)
    ).wait()


def stream_intake_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile incoming pairs by day, counting missing values and short answers."""
    return pairs.profile_intake(
        _read_repartitioned_stream(spark, data_dir, "qa_pairs"),
        _create_job_folder(spark),
    ).wait()


def stream_loss_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each run's loss curves from incoming log records."""
    return training_logs.track_curves(
        _read_table_stream(spark, data_dir, "train_log"), _create_job_folder(spark)
    ).wait()


def stream_early_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each run's early stopping status and best checkpoint from incoming evaluations."""
    return training_logs.watch_early_stopping(
        _read_table_stream(spark, data_dir, "train_log"), _create_job_folder(spark)
    ).wait()


def stream_generate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate one reply per incoming request with the fine-tuned model."""
    model = load_models(spark, data_dir).named("tuned")
    generator = ReplyGenerator(model, model.tokenizer)
    return requests.answer_arrivals(
        _read_table_stream(spark, data_dir, "chat_requests"),
        _create_job_folder(spark),
        generator,
    ).wait()


def _read_table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_file_stream(spark, table_path(data_dir, name), SCHEMAS[name])


def _read_repartitioned_stream(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    return repartition_if_needed(
        _read_table_stream(spark, data_dir, name),
        scan=read_table(spark, data_dir, name),
    )


def _create_job_folder(spark: SparkSession) -> JobFolder:
    return JobFolder(scratch_path(spark, "stream"))
