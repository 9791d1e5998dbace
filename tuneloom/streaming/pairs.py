"""Streaming jobs for incoming question/answer pairs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if

from tuneloom.defaults import SHORT_ANSWER_WORDS, SYSTEM_PROMPT
from tuneloom.functions.chat import build_qa_messages
from tuneloom.functions.periods import to_utc_date
from tuneloom.functions.text import clean_text, word_count
from tuneloom.models.tokenizers import Tokenizer
from tuneloom.operators.cleaning import (
    drop_incomplete,
    is_complete,
    filter_longer_than,
    map_text_columns,
)
from tuneloom.operators.clipping import Fences, fit_length_fences
from tuneloom.operators.duplicates import deduplicate_keep_first
from tuneloom.operators.tokenizing import label_answers
from tuneloom.plans.datasets import DatasetSettings
from tuneloom.runtime.scratch import add_pushdown_barrier
from tuneloom.sources.csv_records import complete_pairs, parse_records, rejected_records
from tuneloom.streaming.runner import JobFolder, RunningJob


def track_first_rows(pairs: DataFrame, folder: JobFolder) -> RunningJob:
    """Upsert each question's first row and its occurrence count, `n_seen`, into the ``first_rows`` table."""
    deduplicated_df = deduplicate_keep_first(
        pairs.select("row_id", "question", "answer"), n_seen=count("*")
    )
    return folder.upsert(deduplicated_df, "first_rows", ["question"])


def fit_answer_fences(training_df: DataFrame) -> Fences:
    """Fit outlier fences for answer length on a batch DataFrame, for use in `export_chats`."""
    return fit_length_fences(
        training_df.select(word_count("answer").alias("a_len")), ["a_len"]
    )["a_len"]


def export_chats(
    pairs: DataFrame,
    folder: JobFolder,
    fences: Fences,
    system_prompt: str = SYSTEM_PROMPT,
) -> RunningJob:
    """Clean complete pairs, filter on answer length clipped to the pre-fitted `fences`, and append to ``chats``."""
    cleaned_df = map_text_columns(
        drop_incomplete(pairs).select("row_id", "question", "answer"), clean_text
    )
    chats_df = cleaned_df.select(
        "row_id",
        word_count("answer").alias("a_len"),
        build_qa_messages("question", "answer", system_prompt).alias("messages"),
    )
    clipped_df = add_pushdown_barrier(chats_df).withColumn(
        "a_len", fences.clamp("a_len")
    )
    return folder.append(filter_longer_than(clipped_df), "chats", "json")


def tokenize_records(
    records: DataFrame,
    folder: JobFolder,
    tokenizer: Tokenizer,
    settings: DatasetSettings = DatasetSettings(),
) -> RunningJob:
    """Tokenize raw CSV records, appending labelled rows to ``tokens`` and rejected records to ``quarantine``."""
    parsed_df = parse_records(records)
    labelled_df = label_answers(
        settings.render(complete_pairs(parsed_df)), tokenizer, settings.max_tokens
    )
    tokens_job = folder.append(
        labelled_df.select("record_id", "n_tokens", "input_ids", "labels"), "tokens"
    )
    quarantine_job = folder.append(rejected_records(parsed_df), "quarantine")
    return RunningJob(tokens_job.queries + quarantine_job.queries, tokens_job.read)


def profile_intake(pairs: DataFrame, folder: JobFolder) -> RunningJob:
    """Upsert metrics per UTC day, including counts of incomplete rows and short answers, into the ``days`` table."""
    row_metrics_df = pairs.filter(col("collected_at").isNotNull()).select(
        to_utc_date("collected_at").alias("day"),
        is_complete(pairs).alias("complete"),
        word_count("answer").alias("words"),
    )
    daily_metrics_df = row_metrics_df.groupBy("day").agg(
        count("*").alias("n_rows"),
        count_if(~col("complete")).alias("n_incomplete"),
        count_if(col("words") <= SHORT_ANSWER_WORDS).alias("n_short"),
        avg("words").alias("mean_words"),
        F.max("words").alias("max_words"),
    )
    return folder.upsert(daily_metrics_df, "days", ["day"])
