"""Streaming inference for incoming requests."""

from pyspark.sql import DataFrame

from tuneloom.operators.generation import ReplyGenerator
from tuneloom.plans.inference import ReplyStore
from tuneloom.runtime.scratch import ship_package
from tuneloom.streaming.runner import JobFolder, RunningJob


def answer_arrivals(
    requests: DataFrame, folder: JobFolder, responder: ReplyGenerator
) -> RunningJob:
    """Append one reply per request to the ``replies`` table, using the same random draws as the batch job.

    Requests are deduplicated against the stored replies, so a duplicate is detected no matter how late it
    arrives, and replaying a micro-batch after a restart is idempotent.
    """
    ship_package(requests.sparkSession)
    store = ReplyStore(requests.sparkSession, folder.path)
    query = folder.for_each_batch(
        requests, "replies", lambda batch_df: store.answer_new(batch_df, responder)
    )
    return RunningJob([query], store.replies.read)
