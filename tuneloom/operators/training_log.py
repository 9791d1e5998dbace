"""Analyse the loss logs of multiple training runs.

A log has the columns `log_id, run_id, step, loss, eval_loss`. A record with `eval_loss` is an evaluation, even
if it also has `loss`; a record with only `loss` is a training point. Duplicate steps resolve to the highest
`log_id`. The log may be heavily skewed by run, so no operator here requires a whole run to fit in one task.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_repeat,
    coalesce,
    col,
    count,
    greatest,
    inline,
    lag,
    least,
    lit,
    max_by,
    struct,
    transform,
    when,
    zeroifnull,
)

from tuneloom.defaults import PATIENCE, IQR_MULTIPLIER
from tuneloom.functions.numbers import compute_iqr_fences, is_finite
from tuneloom.operators.joins import skew_aware_join
from tuneloom.operators.ordering import (
    SLICE_COLUMN,
    Ordering,
    max_before,
    min_before,
    rows_before,
    with_position,
)
from tuneloom.operators.quantiles import with_group_quartiles
from tuneloom.operators.sketches import approx_quartiles
from tuneloom.runtime.scratch import checkpoint, stage
from tuneloom.validation import require_positive

# A loss increase must exceed the upper fence by more than this, so floating-point noise is not flagged as a spike.
_SPIKE_TOLERANCE = 1e-9
# Sentinel for the running minimum of a run that has no finite loss yet.
_INFINITE_LOSS = "double('inf')"


def is_evaluation() -> Column:
    return col("eval_loss").isNotNull()


def is_training_point() -> Column:
    return col("loss").isNotNull() & col("eval_loss").isNull()


def to_log_records(losses: DataFrame, run_id: int = 0) -> DataFrame:
    """Convert a training job's losses (one row per `step`) into a training and an evaluation record per step."""
    steps = losses.withColumn("run_id", lit(run_id).cast("long"))
    log_id = 2 * col("step")
    training = steps.drop("eval_loss").withColumn("log_id", log_id)
    return training.unionByName(
        steps.drop("loss").withColumn("log_id", log_id + 1), allowMissingColumns=True
    )


def loss_series(log: DataFrame) -> DataFrame:
    """Assign each record with a loss to the "train" or "eval" `series`, with a 1-based `point_no`."""
    points = log.filter(is_evaluation() | is_training_point()).withColumns(
        {
            "series": when(is_evaluation(), "eval").otherwise("train"),
            "value": coalesce("eval_loss", "loss"),
        }
    )
    numbered = with_position(points, ["run_id", "series"], ["step", "log_id"])
    return numbered.select(
        "log_id",
        "run_id",
        "series",
        (col("position") + 1).alias("point_no"),
        "step",
        "value",
    )


def curves(log: DataFrame, arrival: str = "log_id", **aggregates: Column) -> DataFrame:
    """Return the latest `train_loss` and `eval_loss` for each run and step. Supports streaming DataFrames.

    Any named `aggregates` are computed over the same records.
    """
    return (
        log.filter(is_evaluation() | is_training_point())
        .groupBy("run_id", "step")
        .agg(
            max_by("loss", when(is_training_point(), col(arrival))).alias("train_loss"),
            max_by("eval_loss", when(is_evaluation(), col(arrival))).alias("eval_loss"),
            *[aggregate.alias(name) for name, aggregate in aggregates.items()],
        )
    )


def evaluations(log: DataFrame) -> DataFrame:
    """Return the latest `eval_loss` and its `log_id` for each run and step."""
    return _latest_per_step(log.filter(is_evaluation()), "eval_loss")


def training_points(log: DataFrame) -> DataFrame:
    """Return the latest training `loss` and its `log_id` for each run and step."""
    return _latest_per_step(log.filter(is_training_point()), "loss")


def best_evaluations(log: DataFrame) -> DataFrame:
    """Return each run's `n_evals` and lowest finite evaluation in the full log, breaking ties by earliest step."""
    best = F.min(_evaluation_sort_key())
    return (
        evaluations(log)
        .groupBy("run_id")
        .agg(
            count("*").alias("n_evals"),
            best["step"].alias("best_step"),
            best["eval_loss"].alias("best_eval_loss"),
        )
    )


def early_stopping(log: DataFrame, patience: int = PATIENCE) -> DataFrame:
    """Find where each run would stop after `patience` consecutive evaluations without improvement.

    An evaluation is an improvement if it is finite and strictly below every earlier finite one. Returns `n_evals`,
    `stop_step` (null if the run never stops), `n_evals_used` up to that step, and the `best_step` and
    `best_eval_loss` of the checkpoint to restore. `n_stale` counts the evaluations after that checkpoint, up to
    `stop_step`, or up to `last_eval_step` if the run never stops.

    Nothing is persisted, so `log` should be cheap to read. `log_id` is optional if no step is evaluated twice.
    """
    require_positive(patience=patience)
    n_to_stop = f"int(low < {_INFINITE_LOSS}) + {patience:d}"
    stop_offset = f"if(n >= {n_to_stop}, start, NULL)"

    def select_from_final_plateau(expr: str) -> str:
        return f"if(count({stop_offset}) > 0, min_by({expr}, {stop_offset}), max_by({expr}, start))"

    aggs = [
        "sum(n) AS n_evals",
        f"min(get(first_steps, {n_to_stop} - 1)) AS stop_step",
        f"coalesce(min({stop_offset} + {n_to_stop}), sum(n)) AS n_evals_used",
        f"{select_from_final_plateau(f'if(low < {_INFINITE_LOSS}, first_steps[0], NULL)')} AS best_step",
        f"{select_from_final_plateau(f'if(low < {_INFINITE_LOSS}, low, NULL)')} AS best_eval_loss",
        f"{select_from_final_plateau(f'least(n - int(low < {_INFINITE_LOSS}), {patience:d})')} AS n_stale",
        "max(last_step) AS last_eval_step",
    ]
    return (
        _summarize_plateaus(log.filter(is_evaluation()), patience + 1)
        .groupBy("run_id")
        .agg(*map(F.expr, aggs))
    )


def compact_evaluations(state: DataFrame) -> DataFrame:
    """Compact `early_stopping` output into a few evaluations per run, from which later evaluations can resume.

    Returns each run's best evaluation and a NaN placeholder for each stale one after it. `n_skipped` counts the
    omitted evaluations.
    """
    end = coalesce("stop_step", "last_eval_step")
    has_best = col("best_step").isNotNull()
    nan_losses = array_repeat(lit(math.nan), col("n_stale").cast("int"))
    stale = transform(
        nan_losses,
        lambda loss, i: struct((end - i).alias("step"), loss.alias("eval_loss")),
    )
    best = when(
        has_best,
        struct(
            col("best_step").alias("step"), col("best_eval_loss").alias("eval_loss")
        ),
    )
    n_skipped = col("n_evals") - col("n_stale") - has_best.cast("long")
    return state.select(
        "run_id",
        inline(array_compact(array_append(stale, best))),
        n_skipped.alias("n_skipped"),
    )


def summarize_runs(
    runs: DataFrame, log: DataFrame, patience: int = PATIENCE
) -> DataFrame:
    """Return the early stopping step, restored checkpoint, final loss and steps saved for each registered run."""
    final_metrics = log.groupBy("run_id").agg(
        F.max("step").alias("last_step"),
        max_by("loss", when(is_training_point(), struct("step", "log_id"))).alias(
            "last_train_loss"
        ),
    )
    return (
        runs.join(early_stopping(log, patience), "run_id", "left")
        .join(final_metrics, "run_id", "left")
        .select(
            "run_id",
            "recipe",
            "stop_step",
            col("best_step").alias("restored_step"),
            col("best_eval_loss").alias("restored_eval_loss"),
            "last_step",
            "last_train_loss",
            zeroifnull(col("last_step") - col("stop_step")).alias("steps_saved"),
        )
    )


def evaluation_gaps(log: DataFrame) -> DataFrame:
    """Match each evaluation to the run's latest training point at or before it, and compute the loss `gap`."""
    steps = stage(curves(log))
    ordering = Ordering.of(steps, ["run_id"], ["step"])
    train_point = when(col("train_loss").isNotNull(), struct("step", "train_loss"))
    eval_steps = ordering.measure(steps, earlier=max_before(train_point)).filter(
        is_evaluation()
    )
    latest = greatest("earlier", train_point)
    eval_loss = col("eval_loss")
    train_loss = latest["train_loss"]
    return eval_steps.select(
        "run_id",
        "step",
        "eval_loss",
        latest["step"].alias("train_step"),
        train_loss.alias("train_loss"),
        when(
            is_finite(eval_loss) & is_finite(train_loss), eval_loss - train_loss
        ).alias("gap"),
    )


def rank_runs(runs: DataFrame, log: DataFrame) -> DataFrame:
    """Rank runs by best evaluation within each recipe and base model.

    `place` is the 1-based rank, and `behind` is the loss difference from the top-ranked run.
    """
    best = best_evaluations(log).filter(col("best_step").isNotNull()).drop("n_evals")
    scored_runs = checkpoint(
        runs.select("run_id", "recipe", "base_model", "learning_rate").join(
            best, "run_id"
        )
    )
    ordering = Ordering.of(
        scored_runs, ["recipe", "base_model"], ["best_eval_loss", "best_step", "run_id"]
    )
    ranked = ordering.measure(
        scored_runs, place=rows_before(), leader=min_before("best_eval_loss")
    )
    gap_to_best = col("best_eval_loss") - least("leader", "best_eval_loss")
    return ranked.withColumns({"place": col("place") + 1, "behind": gap_to_best}).drop(
        "leader", SLICE_COLUMN
    )


def spikes(log: DataFrame, whisker: float = IQR_MULTIPLIER) -> DataFrame:
    """Detect training loss spikes: "not_finite" losses, or a "jump" where `rise` exceeds the run's upper IQR fence.

    `rise` is the change in loss since the run's previous finite point.
    """
    points = stage(training_points(log).drop("log_id"))
    finite = is_finite("loss")
    ordering = Ordering.of(points, ["run_id"], ["step"])
    points = ordering.measure(
        points, earlier=max_before(when(finite, struct("step", "loss")))
    )
    points = points.withColumn("rise", when(finite, col("loss") - col("earlier.loss")))
    with_fences = with_group_quartiles(points, ordering, "rise").withColumns(
        compute_iqr_fences(whisker)
    )
    kind = when(~finite, "not_finite").when(
        col("rise") - col("upper_fence") > _SPIKE_TOLERANCE, "jump"
    )
    return with_fences.select(
        "run_id", "step", "loss", "rise", kind.alias("kind")
    ).filter(col("kind").isNotNull())


def loss_bands(runs: DataFrame, log: DataFrame, rank_error: float = 0.01) -> DataFrame:
    """Compute approximate quartiles of finite training loss across registered runs, for each recipe and step."""
    run_sizes = log.groupBy("run_id").count()
    recipes = checkpoint(runs.select("run_id", "recipe").join(run_sizes, "run_id"))
    points = (
        training_points(log)
        .filter(is_finite("loss"))
        .withColumnRenamed("loss", "value")
    )
    joined = skew_aware_join(points, recipes, "run_id", size="count", spread_by="step")
    return approx_quartiles(joined, ["recipe", "step"], rank_error).withColumnRenamed(
        "n", "n_runs"
    )


def _latest_per_step(records: DataFrame, column: str) -> DataFrame:
    grouped = records.groupBy("run_id", "step")
    return grouped.agg(
        max_by(column, "log_id").alias(column), F.max("log_id").alias("log_id")
    )


def _summarize_plateaus(records: DataFrame, n_first_steps: int) -> DataFrame:
    """Return one row per plateau: an improvement and the stale evaluations that follow it.

    Evaluations before the first improvement form their own plateau. A plateau is keyed by `low`, the running
    minimum finite loss, and spans `n` evaluations from position `start` in its run. `first_steps` begins with the
    plateau's first `n_first_steps` steps, and holds at most that many from any one slice.
    """
    ordering = Ordering.of(records, ["run_id"], ["step"])
    # If every run fits in one task, a single shuffle by run serves all the operations below.
    points = records if ordering.cuts else records.repartition("run_id")
    points = (
        _latest_per_step(points, "eval_loss") if "log_id" in records.columns else points
    )
    loss_or_inf = F.expr(
        f"if(abs(eval_loss) < {_INFINITE_LOSS}, eval_loss, {_INFINITE_LOSS})"
    )
    points = ordering.measure(
        points, position=rows_before(), earlier=min_before(loss_or_inf)
    )
    min_loss = least("earlier", loss_or_inf)
    points = points.withColumns(
        {
            "low": min_loss,
            "low_far_back": lag(min_loss, n_first_steps).over(ordering.window),
        }
    )
    first_steps = (
        "sort_array(collect_list(if(low <=> low_far_back, NULL, step))) AS first_steps"
    )
    aggs = [
        "count(*) AS n",
        "min(position) AS start",
        first_steps,
        "max(step) AS last_step",
    ]
    return points.groupBy("run_id", "low").agg(*map(F.expr, aggs))


def _evaluation_sort_key() -> Column:
    """Return a struct that sorts evaluations best first, or null if `eval_loss` is not finite."""
    return when(is_finite("eval_loss"), struct("eval_loss", "step"))
