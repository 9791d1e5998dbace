"""Tests comparing early stopping on partitioned runs with a sequential reference implementation."""

import math
import random

import pytest

from tests.helpers import frame, get_physical_plan, to_sorted_tuples, write_file
from tuneloom.operators.training_log import early_stopping


def simulate_early_stopping(losses: list[float], patience: int) -> tuple:
    best_step, best_loss, n_stale = None, None, 0
    for step, loss in enumerate(losses):
        improved = math.isfinite(loss) and (best_loss is None or loss < best_loss)
        best_step, best_loss, n_stale = (
            (step, loss, 0) if improved else (best_step, best_loss, n_stale + 1)
        )
        if n_stale == patience:
            return (
                len(losses),
                step,
                step + 1,
                best_step,
                best_loss,
                n_stale,
                len(losses) - 1,
            )
    return (
        len(losses),
        None,
        len(losses),
        best_step,
        best_loss,
        n_stale,
        len(losses) - 1,
    )


@pytest.mark.parametrize("patience", [1, 3, 150])
def test_early_stopping_matches_reference_across_partition_boundaries(
    spark, as_if_huge, tmp_path, patience
):
    rng = random.Random(patience)
    runs = [
        rng.choices([1.0, 2.0, 3.0, math.nan, math.inf, -math.inf], k=rng.randint(1, 7))
        for _ in range(40)
    ]
    runs += [
        [max(100.0 - step, 0.0) for step in range(400)] + [-1.0],
        [math.nan] * 200 + [1.0],
    ]
    rows = [
        (run_id, step, loss)
        for run_id, losses in enumerate(runs)
        for step, loss in enumerate(losses)
    ]
    log_df = spark.read.parquet(
        write_file(
            tmp_path / "log.parquet", rows, "run_id long, step long, eval_loss double"
        )
    )
    result_df = early_stopping(log_df, patience)
    assert get_physical_plan(result_df).count("FileScan") == 2
    assert "shufflepartitionidpassthrough" in get_physical_plan(result_df)
    assert to_sorted_tuples(result_df) == [
        (run_id, *simulate_early_stopping(losses, patience))
        for run_id, losses in enumerate(runs)
    ]


def test_short_runs_use_one_shuffle_and_keep_latest_record_per_step(
    spark, stored_plans
):
    losses = [3.0, 2.0, 2.0, 4.0, 2.0, 1.0]
    rows = [(10 + step, 7, step, loss) for step, loss in enumerate(losses)] + [
        (1, 7, 3, 0.0),
        (99, 7, 4, None),
    ]
    result_df = early_stopping(
        frame(spark, rows, "log_id long, run_id long, step long, eval_loss double")
    )
    assert (
        get_physical_plan(result_df).count("Exchange") == 1
        and "SortAggregate" not in get_physical_plan(result_df)
        and not stored_plans
    )
    assert to_sorted_tuples(result_df) == [(7, *simulate_early_stopping(losses, 3))]
