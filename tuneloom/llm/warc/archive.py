"""A content-addressed archive stored as two Parquet tables, which are joined to restore the original records.

`payloads` holds the deduplicated payloads, keyed by SHA-256. `heads` holds each record's raw headers and
payload digest. Duplicate records are preserved, but record order is not. A null head or payload is restored
as empty bytes.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    raise_error,
    sha2,
    unhex,
    when,
)

from tuneloom.llm.workspace import workspace
from tuneloom.operators.joins import salted_join


def store_records(records: DataFrame, path: str) -> None:
    """Write a new archive. `heads` is written last, so its presence marks the archive as complete."""
    head, payload = (
        coalesce(name, lit(b"")).alias(name) for name in ("head", "payload")
    )
    hashed_records = records.select(head, payload).withColumn(
        "sha256", unhex(sha2("payload", 256))
    )
    with workspace(records.sparkSession):
        # Group by the payload as well as its digest, so that hash collisions show up as separate rows.
        payloads = hashed_records.groupBy("sha256", "payload").agg(
            count("*").alias("n_records")
        )
        payloads.write.parquet(f"{path}/payloads", compression="zstd")
        digest_counts = (
            records.sparkSession.read.parquet(f"{path}/payloads")
            .groupBy("sha256")
            .count()
        )
        if not digest_counts.filter(col("count") > 1).isEmpty():
            raise ValueError("different payloads have the same SHA-256")
        hashed_records.select("head", "sha256").write.parquet(
            f"{path}/heads", compression="zstd"
        )


def restore_records(spark: SparkSession, path: str) -> DataFrame:
    """Restore archived records byte for byte. Reading a payload fails if it is missing or has a digest mismatch."""
    heads = spark.read.parquet(f"{path}/heads")
    payloads = spark.read.parquet(f"{path}/payloads")
    joined = salted_join(
        heads,
        payloads.hint("merge"),
        "sha256",
        "n_records",
        "head",
        heads.count(),
        "left",
    )
    error = raise_error(concat(lit("missing or damaged payload "), F.hex("sha256")))
    verified = when(
        unhex(sha2("payload", 256)) == col("sha256"), col("payload")
    ).otherwise(error)
    return joined.select("head", verified.alias("payload"))
