"""Training log jobs: publishing loss series, recovering logs from state files and backfilling loss curves."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnotnull, isnull, when

from tuneloom.operators.training_log import (
    curves,
    is_evaluation,
    is_training_point,
    loss_series,
)
from tuneloom.runtime.scratch import stage
from tuneloom.sources.keyed_table import KeyedTable
from tuneloom.sources.parquet import write_parquet
from tuneloom.sources.trainer_states import get_latest_log_entries, parse_states
from tuneloom.sources.versions import VersionedOutput, publish
from tuneloom.validation import require_columns, require_paths

SERIES_SCHEMA = "log_id bigint, run_id bigint, series string, point_no bigint, step bigint, value double"
CURVE_SCHEMA = "run_id bigint, step bigint, train_loss double, eval_loss double"

_LOSSES = ("train_loss", "eval_loss")
_MAX_LOG_ID = 2**63 - 1


def report_metrics(log: DataFrame, output: str) -> str:
    """Publish the loss series of all runs for plotting, and return the output folder.

    The folder contains ``train_loss``, ``eval_loss`` and their union, ``combined``. A rerun replaces all three.
    """
    require_paths(output=output)
    require_columns(log, "log_id", "run_id", "step", "loss", "eval_loss")

    def write_series(folder: str) -> None:
        write_parquet(loss_series(log), f"{folder}/combined")
        combined = read_series(log.sparkSession, f"{folder}/combined")
        for series in ("train", "eval"):
            write_parquet(
                combined.filter(col("series") == series), f"{folder}/{series}_loss"
            )

    return VersionedOutput(log.sparkSession, output).publish(write_series)


def read_series(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(SERIES_SCHEMA).parquet(folder)


def log_from_states(states: DataFrame, quarantine_path: str) -> DataFrame:
    """Return the log entries from each run's latest valid state file, quarantining malformed files."""
    require_paths(quarantine_path=quarantine_path)
    is_malformed = isnull("history")
    parsed = stage(
        parse_states(states).withColumn(
            "state_json", when(is_malformed, col("state_json"))
        )
    )
    publish(parsed.filter(is_malformed).drop("history"), quarantine_path, write_parquet)
    return get_latest_log_entries(parsed)


class CurveTable:
    """Persisted loss curves. `origin` records whether a row came from the "log", a "state" file, or "both"."""

    def __init__(self, spark: SparkSession, path: str):
        require_paths(path=path)
        schema = f"{CURVE_SCHEMA}, origin string, train_loss_rank bigint, eval_loss_rank bigint"
        self.table = KeyedTable(spark, path, schema, ["run_id", "step"])

    def add_log(self, log: DataFrame) -> None:
        """Upsert records from the log collector. Handles out-of-order, overlapping and duplicate logs."""
        ranks = {
            "train_loss_rank": F.max(when(is_training_point(), col("log_id"))),
            "eval_loss_rank": F.max(when(is_evaluation(), col("log_id"))),
        }
        self._merge(curves(log, **ranks), "log", log)

    def backfill(self, entries: DataFrame) -> None:
        """Upsert non-null losses from state file entries, overriding logged values. Idempotent; never deletes data."""
        ranks = {f"{loss}_rank": when(isnotnull(loss), _MAX_LOG_ID) for loss in _LOSSES}
        self._merge(
            curves(entries, arrival="entry_no").withColumns(ranks), "state", entries
        )

    def read(self) -> DataFrame:
        return self.table.read().drop(*[f"{loss}_rank" for loss in _LOSSES])

    def _merge(self, updates: DataFrame, origin: str, source: DataFrame) -> None:
        """Upsert `updates`, keeping the higher-ranked value of each loss. Ties go to the incoming value."""
        existing = self.table.read(including=source.select("run_id")).alias("old")
        merged_columns = [
            when(col("origin") != origin, "both").otherwise(origin).alias("origin")
        ]
        for loss in _LOSSES:
            rank = greatest(f"old.{loss}_rank", f"new.{loss}_rank")
            value = when(col(f"new.{loss}_rank") == rank, col(f"new.{loss}")).otherwise(
                col(f"old.{loss}")
            )
            merged_columns += [value.alias(loss), rank.alias(f"{loss}_rank")]
        self.table.upsert(
            updates.alias("new")
            .join(existing, self.table.keys, "left")
            .select(*self.table.keys, *merged_columns)
        )
