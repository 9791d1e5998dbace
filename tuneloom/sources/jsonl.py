"""JSON Lines I/O: one UTF-8 object per row, with non-ASCII text unescaped and null fields included."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tuneloom.defaults import SYSTEM_PROMPT
from tuneloom.functions.chat import build_qa_messages
from tuneloom.runtime.session import CONCURRENT_WRITER_SETTINGS, unless_set


def write_jsonl(df: DataFrame, folder: str, partition_by: str | None = None) -> None:
    """Write all columns as JSON Lines to a new folder, optionally partitioned by `partition_by`."""
    writer = df.write.partitionBy(partition_by) if partition_by else df.write
    with unless_set(df.sparkSession, CONCURRENT_WRITER_SETTINGS):
        writer.json(folder, ignoreNullFields=False)


def write_messages(
    pairs: DataFrame, folder: str, system_prompt: str = SYSTEM_PROMPT
) -> None:
    """Write each pair as ``{"messages": [system, user, assistant]}``."""
    write_jsonl(
        pairs.select(
            build_qa_messages("question", "answer", system_prompt).alias("messages")
        ),
        folder,
    )


def write_prompt_response(pairs: DataFrame, folder: str) -> None:
    """Write each pair as ``{"prompt": question, "response": answer}``."""
    write_jsonl(
        pairs.select(col("question").alias("prompt"), col("answer").alias("response")),
        folder,
    )


def read_jsonl(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read JSON Lines with an explicit schema. A malformed record fails the job."""
    return spark.read.json(path, schema=schema, mode="FAILFAST")
