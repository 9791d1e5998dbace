"""Checkpoint retention for training runs, derived from their logs.

A run saves a checkpoint at each logged step that is a positive multiple of the save interval. When a save exceeds
the retention limit, the oldest checkpoint is evicted, or the second oldest if the oldest is the best so far.

The log does not need to be replayed. After any save, a run retains its latest `limit - 1` checkpoints plus either
the best, if it is older than those, or the one just before them. The evicted checkpoint therefore depends only on
the position of the save and the position of the best checkpoint before and after it. These are running aggregates,
so a run of any length can be partitioned across many tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, least, max_by, struct, when

from tuneloom.defaults import CHECKPOINT_LIMIT, SAVE_STEPS
from tuneloom.functions.numbers import is_finite
from tuneloom.operators.ordering import Ordering, min_before, rows_before
from tuneloom.operators.training_log import is_evaluation
from tuneloom.runtime.scratch import stage
from tuneloom.validation import require_positive


def saved_checkpoints(log_df: DataFrame, save_steps: int = SAVE_STEPS) -> DataFrame:
    """Return the `run_id` and `step` of each checkpoint, with the last `eval_loss` logged at that step, if any."""
    require_positive(save_steps=save_steps)
    saves_df = log_df.filter(
        isnotnull("run_id") & (col("step") > 0) & (col("step") % save_steps == 0)
    )
    last_eval_loss = max_by("eval_loss", when(is_evaluation(), col("log_id")))
    return saves_df.groupBy("run_id", "step").agg(last_eval_loss.alias("eval_loss"))


def checkpoint_lifetimes(
    log_df: DataFrame, save_steps: int = SAVE_STEPS, limit: int = CHECKPOINT_LIMIT
) -> DataFrame:
    """Return `saved_checkpoints` with `best_step` and `deleted_at_step` added.

    `best_step` is the step with the run's lowest finite loss so far (earliest on ties), or null if there is none.
    `deleted_at_step` is the step whose save evicts this checkpoint, or null if the checkpoint is retained.
    """
    if limit < 2:
        raise ValueError(
            f"limit must leave room for the best and the latest checkpoint, not be {limit}"
        )
    saves_df = stage(saved_checkpoints(log_df, save_steps))
    ordering = Ordering.of(saves_df, ["run_id"], ["step"])
    candidate = when(is_finite("eval_loss"), struct("eval_loss", "step", "position"))
    saves_df = ordering.measure(
        ordering.measure(saves_df, position=rows_before()),
        earlier=min_before(candidate),
    )

    best = least("earlier", candidate)
    cutoff = col("position") - limit
    oldest = least("earlier.position", cutoff)
    evicted = when(
        cutoff >= 0, when(best["position"] == oldest, cutoff + 1).otherwise(oldest)
    )
    columns = [
        "run_id",
        "step",
        "eval_loss",
        best["step"].alias("best_step"),
        "position",
        evicted.alias("displaced"),
    ]
    saves_df = stage(saves_df.select(*columns))
    evicted_df = saves_df.select(
        "run_id",
        col("displaced").alias("position"),
        col("step").alias("deleted_at_step"),
    )
    return saves_df.join(evicted_df, ["run_id", "position"], "left").drop(
        "position", "displaced"
    )
