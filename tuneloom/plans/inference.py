"""Idempotent batch inference that stores one reply per request."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, pmod, xxhash64

from tuneloom.models.base import Model
from tuneloom.models.tokenizers import Tokenizer
from tuneloom.operators.generation import REPLY_SCHEMA, ReplyGenerator, SamplingSettings
from tuneloom.sources.keyed_table import KeyedTable
from tuneloom.sources.tables import SCHEMAS
from tuneloom.validation import require_paths, require_positive


class ReplyStore:
    """The output tables of an inference job: `replies`, and `rejected` for requests with null input."""

    def __init__(self, spark: SparkSession, folder: str):
        require_paths(folder=folder)
        self.replies = KeyedTable(
            spark, f"{folder}/replies", REPLY_SCHEMA, ["request_id"]
        )
        self.rejected = KeyedTable(
            spark, f"{folder}/rejected", SCHEMAS["chat_requests"], ["request_id"]
        )

    def answer_new(self, requests: DataFrame, generator: ReplyGenerator) -> None:
        """Generate and store replies for unanswered requests. This operation is idempotent."""
        self.rejected.upsert(
            requests.filter(isnull("user_input")).dropDuplicates(["request_id"])
        )
        deduplicated = requests.dropDuplicates(["request_id"])
        existing_replies = self.replies.read(including=requests.select("request_id"))
        self.replies.append(
            generator.answer(deduplicated.join(existing_replies, "request_id", "anti"))
        )


def run_batch_inference(
    requests: DataFrame,
    output: str,
    model: Model,
    tokenizer: Tokenizer,
    sampling: SamplingSettings = SamplingSettings(),
    instalments: int = 1,
) -> DataFrame:
    """Generate replies for requests that have none in `output` yet, and return all stored replies.

    Set `instalments` to commit a long job in that many batches, so an interruption loses at most one batch.
    """
    require_positive(instalments=instalments)
    store = ReplyStore(requests.sparkSession, output)
    generator = ReplyGenerator(model, tokenizer, sampling)
    hash_bucket = pmod(xxhash64("request_id"), instalments)
    for batch_index in range(instalments):
        store.answer_new(
            (
                requests
                if instalments == 1
                else requests.filter(hash_bucket == batch_index)
            ),
            generator,
        )
    return store.replies.read()
