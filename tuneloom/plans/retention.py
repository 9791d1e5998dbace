"""Retention planning for a training checkpoint store with a per-run checkpoint limit.

The job finds expired checkpoint folders and their sizes, and publishes their paths for the store's owner to act
on. Like all jobs in this project, it never deletes data that it did not write.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    isnull,
    length,
    lit,
    regexp_extract,
    substring,
    when,
)

from tuneloom.defaults import CHECKPOINT_LIMIT, SAVE_STEPS
from tuneloom.operators.checkpoints import checkpoint_lifetimes
from tuneloom.runtime import files
from tuneloom.sources.parquet import write_parquet
from tuneloom.sources.versions import VersionedOutput
from tuneloom.validation import require_paths

# Matches a run folder ("7", "run-7" or "run_id=7") followed by a checkpoint folder, relative to the store root.
_CHECKPOINT_PATTERN = r"\A(/(?:[A-Za-z_]+[-=]?)?(-?\d+)/checkpoint-(\d+))(?:/|\z)"


class RetentionPlan(NamedTuple):
    """The published results of `checkpoint_lifetimes` and, if a store was given, `classify_stored_checkpoints`."""

    lifetimes: DataFrame
    stored: DataFrame | None


def plan_retention(
    log: DataFrame,
    output: str,
    save_steps: int = SAVE_STEPS,
    limit: int = CHECKPOINT_LIMIT,
    store: str | None = None,
) -> RetentionPlan:
    """Publish the ``lifetimes`` table and, if `store` is given, the ``stored`` table and ``expired`` text files.

    ``expired`` contains only the paths of stored checkpoints rotated out by a later save, one per line.
    """
    require_paths(output=output, **{} if store is None else {"store": store})
    spark = log.sparkSession
    lifetimes = checkpoint_lifetimes(log, save_steps, limit)

    def write_plan(folder: str) -> None:
        write_parquet(lifetimes, f"{folder}/lifetimes")
        if store:
            classified = classify_stored_checkpoints(
                list_stored_checkpoints(spark, store),
                spark.read.parquet(f"{folder}/lifetimes"),
            )
            write_parquet(classified, f"{folder}/stored")
            expired = spark.read.parquet(f"{folder}/stored").filter(
                col("status") == "expired"
            )
            expired.select("path").write.text(f"{folder}/expired")

    folder = VersionedOutput(spark, output).publish(write_plan)
    stored = spark.read.parquet(f"{folder}/stored") if store else None
    return RetentionPlan(
        spark.read.schema(lifetimes.schema).parquet(f"{folder}/lifetimes"), stored
    )


def list_stored_checkpoints(spark: SparkSession, store: str) -> DataFrame:
    """List `run_id`, `step`, `path` and `n_bytes` per ``RUN/checkpoint-STEP`` in `store`, without reading contents."""
    root = files.qualified_path(spark, store).rstrip("/")
    listing = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(store)
    )
    relative_path = substring("path", len(root) + 1, length("path"))
    folder, run_id, step = (
        regexp_extract(relative_path, _CHECKPOINT_PATTERN, group) for group in (1, 2, 3)
    )
    columns = [
        run_id.try_cast("long"),
        step.try_cast("long"),
        concat(lit(root), folder),
        "length",
    ]
    checkpoint_files = (
        listing.select(*columns).toDF("run_id", "step", "path", "length").dropna()
    )
    return checkpoint_files.groupBy("run_id", "step", "path").agg(
        F.sum("length").alias("n_bytes")
    )


def classify_stored_checkpoints(stored: DataFrame, lifetimes: DataFrame) -> DataFrame:
    """Add `deleted_at_step` and `status` ("expired", "kept" or "unlogged") to each stored checkpoint.

    A checkpoint missing from the log may be newer than the log, so it is never marked as expired.
    """
    status = (
        when(isnull("deleted_at_step"), "kept").otherwise("expired").alias("status")
    )
    classified = stored.join(
        lifetimes.select("run_id", "step", "deleted_at_step", status),
        ["run_id", "step"],
        "left",
    )
    return classified.fillna({"status": "unlogged"})
