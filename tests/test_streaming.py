"""Test streaming jobs with out-of-order input and crashes between writing a batch and committing it."""

import random
from itertools import count
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tests.helpers import (
    arrow_table,
    assert_same_rows,
    find_files_without_values,
    frame,
    settings,
    run_duckdb_query,
    to_sorted_tuples,
    unreadable,
)
from tests.toy_model import SAMPLING, TOKENIZER, request, table_model
from tuneloom.operators.clipping import Fences
from tuneloom.operators.generation import ReplyGenerator
from tuneloom.plans.inference import ReplyStore
from tuneloom.queries import cleaning_sql, streams_sql
from tuneloom.runtime.session import BUCKET_BYTES
from tuneloom.sources.tables import SCHEMAS, table_path
from tuneloom.streaming import pairs, requests, training_logs
from tuneloom.streaming.runner import JobFolder, read_file_stream


class StreamingJobHarness:
    """Write input files for a streaming job and restart the job for each file."""

    def __init__(self, spark, root: Path, table: str, job, *job_args):
        self.spark = spark
        self.schema = SCHEMAS[table]
        self.job = job
        self.settings = job_args
        self.inbox = root / "inbox"
        self.folder = root / "job"
        self.numbers = count()
        self.inbox.mkdir()

    def deliver(self, rows):
        rows = arrow_table(rows, self.schema) if isinstance(rows, list) else rows
        pq.write_table(rows, self.inbox / f"{next(self.numbers)}.parquet")
        stream_df = read_file_stream(
            self.spark, str(self.inbox), self.schema, files_per_batch=1
        )
        return self.job(stream_df, JobFolder(str(self.folder)), *self.settings).wait()

    def forget_first_commit(self):
        """Delete the first micro-batch's commit log entry to simulate a crash just before the commit."""
        for commits_dir in self.folder.glob("_progress/*/commits"):
            (commits_dir / "0").unlink()
            (commits_dir / ".0.crc").unlink(missing_ok=True)

    def deliver_with_a_crash(self, path: str):
        rows = pq.read_table(path)
        rows = rows.take(random.Random(5).sample(range(len(rows)), len(rows)))
        self.deliver(rows[: len(rows) // 2])
        self.forget_first_commit()
        return self.deliver(rows[len(rows) // 2 :])


@pytest.mark.parametrize(
    ("job", "table", "statement"),
    [
        (pairs.track_first_rows, "qa_pairs", streams_sql.STREAM_DEDUP_QUESTIONS),
        (pairs.profile_intake, "qa_pairs", streams_sql.STREAM_INTAKE_PROFILE),
        (training_logs.track_curves, "train_log", streams_sql.STREAM_LOSS_CURVES),
        (
            training_logs.watch_early_stopping,
            "train_log",
            streams_sql.STREAM_EARLY_STOP,
        ),
    ],
    ids=["first rows", "intake", "curves", "early stopping"],
)
def test_sink_table_matches_batch_result_after_crash(
    spark, data_dir, tmp_path, job, table, statement
):
    result_df = StreamingJobHarness(spark, tmp_path, table, job).deliver_with_a_crash(
        table_path(data_dir, table)
    )
    assert_same_rows(result_df, run_duckdb_query(data_dir, statement))
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_chats_are_appended_exactly_once_with_unicode_unescaped(
    spark, data_dir, tmp_path
):
    fitted = run_duckdb_query(data_dir, cleaning_sql.CLIPPER_FIT_APPLY)[0]
    harness = StreamingJobHarness(
        spark,
        tmp_path,
        "qa_pairs",
        pairs.export_chats,
        Fences(fitted["lower_fence"], fitted["upper_fence"]),
    )
    result_df = harness.deliver_with_a_crash(table_path(data_dir, "qa_pairs"))
    assert_same_rows(
        result_df, run_duckdb_query(data_dir, streams_sql.STREAM_CHAT_EXPORT)
    )
    assert any(
        "bác sĩ" in path.read_text("utf-8")
        for path in harness.folder.glob("chats/*.json")
    )


def test_late_evaluation_retracts_early_stop_and_stale_evaluation_is_ignored(
    spark, tmp_path
):
    harness = StreamingJobHarness(
        spark, tmp_path, "train_log", training_logs.watch_early_stopping
    )
    plateau_rows = [
        (step, run_id, step, None, None, 2.0)
        for run_id in (1, 2)
        for step in (10, 20, 30, 40)
    ]
    assert to_sorted_tuples(harness.deliver(plateau_rows)) == [
        (1, 4, 40, 10, 2.0),
        (2, 4, 40, 10, 2.0),
    ]
    late_rows = [(99, 1, 25, None, None, 1.0), (5, 1, 30, None, None, 0.5)]
    assert to_sorted_tuples(harness.deliver(late_rows)) == [
        (1, 5, None, 25, 1.0),
        (2, 4, 40, 10, 2.0),
    ]


def test_redelivered_request_is_answered_once(spark, tmp_path):
    generator = ReplyGenerator(table_model(spark), TOKENIZER, SAMPLING)
    harness = StreamingJobHarness(
        spark, tmp_path, "chat_requests", requests.answer_arrivals, generator
    )
    harness.deliver([request(2), request(2), request(3, None)])
    harness.forget_first_commit()
    replies_df = harness.deliver([request(1), request(2), request(3, None)])
    assert to_sorted_tuples(replies_df) == to_sorted_tuples(
        generator.answer(frame(spark, [request(1), request(2)], harness.schema))
    )
    assert to_sorted_tuples(
        ReplyStore(spark, str(harness.folder)).rejected.read(), "request_id"
    ) == [(3,)]


def test_small_batch_reads_only_reply_files_with_matching_keys(spark, tmp_path):
    generator = ReplyGenerator(table_model(spark), TOKENIZER, SAMPLING)
    harness = StreamingJobHarness(
        spark, tmp_path, "chat_requests", requests.answer_arrivals, generator
    )
    with settings(spark, {BUCKET_BYTES: 2000}):
        initial_replies = to_sorted_tuples(
            harness.deliver([request(request_id) for request_id in range(300)])
        )
    with unreadable(
        find_files_without_values(harness.folder / "replies", "request_id", 7)
    ):
        result_df = harness.deliver([request(7)])
    assert to_sorted_tuples(result_df) == initial_replies


def test_in_order_steps_do_not_read_evaluation_history(spark, data_dir, tmp_path):
    log = pq.read_table(table_path(data_dir, "train_log"))
    is_early_step = pc.field("step") <= pc.approximate_median(log["step"]).as_py()
    harness = StreamingJobHarness(
        spark, tmp_path, "train_log", training_logs.watch_early_stopping
    )
    with settings(spark, {BUCKET_BYTES: 1000}):
        harness.deliver(log.filter(is_early_step))
    with unreadable(
        find_files_without_values(harness.folder / "evaluations", "run_id")
    ):
        result_df = harness.deliver(log.filter(~is_early_step))
    assert_same_rows(
        result_df, run_duckdb_query(data_dir, streams_sql.STREAM_EARLY_STOP)
    )

    replayed_eval = log.filter(is_early_step & pc.field("eval_loss").is_valid())[:1]
    with unreadable(
        find_files_without_values(
            harness.folder, "run_id", replayed_eval["run_id"][0].as_py()
        )
    ):
        result_df = harness.deliver(replayed_eval)
    assert_same_rows(
        result_df, run_duckdb_query(data_dir, streams_sql.STREAM_EARLY_STOP)
    )
