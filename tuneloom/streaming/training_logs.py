"""Streaming jobs that process logs from active training runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull

from tuneloom.defaults import PATIENCE
from tuneloom.operators.training_log import (
    curves,
    early_stopping,
    compact_evaluations,
    evaluations,
)
from tuneloom.runtime.scratch import checkpoint
from tuneloom.streaming.runner import JobFolder, RunningJob

_EVALUATION_SCHEMA = "run_id bigint, step bigint, eval_loss double, log_id bigint"
_STATUS_SCHEMA = (
    "run_id bigint, n_evals bigint, stop_step bigint, best_step bigint, best_eval_loss double, "
    "n_stale bigint, last_eval_step bigint, patience int"
)


def track_curves(log: DataFrame, folder: JobFolder) -> RunningJob:
    """Upsert training and validation loss for each run and step into the ``curves`` table."""
    return folder.upsert(curves(log), "curves", ["run_id", "step"])


def watch_early_stopping(
    log: DataFrame, folder: JobFolder, patience: int = PATIENCE
) -> RunningJob:
    """Upsert each run's early stopping signal and best checkpoint into the ``status`` table.

    A late or updated evaluation can change or retract a signal, so each run's full history is required.
    The history may be too large for one state store entry, so it is stored in the ``evaluations`` table and
    read only for runs that need recomputing. Runs with append-only updates resume from their stored status.
    """
    history_table = folder.table(
        log.sparkSession, "evaluations", _EVALUATION_SCHEMA, ["run_id", "step"]
    )
    status_table = folder.table(log.sparkSession, "status", _STATUS_SCHEMA, ["run_id"])

    def process_batch(batch_df: DataFrame) -> None:
        new_evals = checkpoint(evaluations(batch_df))
        first_new_steps = new_evals.groupBy("run_id").agg(
            F.min("step").alias("first_new_step")
        )
        stored_status = checkpoint(
            status_table.read(including=new_evals.select("run_id")).join(
                first_new_steps, "run_id"
            )
        )
        can_resume = (col("first_new_step") > col("last_eval_step")) & (
            col("patience") == patience
        )
        runs_to_recompute = stored_status.filter(~can_resume).select("run_id")
        stored_evals = history_table.read(including=runs_to_recompute).join(
            runs_to_recompute, "run_id", "semi"
        )
        merged_evals = checkpoint(evaluations(new_evals.unionByName(stored_evals)))
        history_table.upsert(
            merged_evals.join(
                new_evals.select(*history_table.keys), history_table.keys, "semi"
            )
        )

        compacted_evals = compact_evaluations(stored_status.filter(can_resume))
        new_status = early_stopping(
            merged_evals.drop("log_id").unionByName(compacted_evals.drop("n_skipped")),
            patience,
        )
        new_status = new_status.join(
            compacted_evals.select("run_id", "n_skipped").distinct(), "run_id", "left"
        )
        n_evals = col("n_evals") + zeroifnull("n_skipped")
        status_table.upsert(
            new_status.withColumns({"n_evals": n_evals, "patience": lit(patience)})
        )

    query = folder.for_each_batch(log, "status", process_batch)
    return RunningJob(
        [query],
        lambda: status_table.read().drop("n_stale", "last_eval_step", "patience"),
    )
