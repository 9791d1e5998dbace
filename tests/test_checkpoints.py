"""Test checkpoint lifetimes against a simulation of each run, and the listing of expired checkpoint directories."""

import math
import random

import pytest

from tests.helpers import frame, to_sorted_tuples, write_file
from tuneloom.cli import main
from tuneloom.operators.checkpoints import checkpoint_lifetimes
from tuneloom.plans.retention import plan_retention

LOG_SCHEMA = "log_id bigint, run_id bigint, step bigint, eval_loss double"
FIVE_CHECKPOINTS = [
    (step, 7, step, loss)
    for step, loss in zip(range(50, 300, 50), [2.0, 3.0, 4.0, 1.0, 5.0])
]


def simulate_checkpoint_retention(
    losses: dict[int, float | None], limit: int
) -> list[tuple]:
    retained_steps, finite_losses, rows = [], [], {}
    for step, loss in sorted(losses.items()):
        finite_losses += (
            [(loss, step)] if loss is not None and math.isfinite(loss) else []
        )
        best_step = min(finite_losses)[1] if finite_losses else None
        retained_steps, rows[step] = [*retained_steps, step], [step, best_step, None]
        if len(retained_steps) > limit:
            evicted_step = next(
                candidate for candidate in retained_steps if candidate != best_step
            )
            retained_steps.remove(evicted_step)
            rows[evicted_step][2] = step
    return list(map(tuple, rows.values()))


@pytest.mark.parametrize("limit", [2, 3, 60])
def test_evictions_in_partitioned_runs_match_simulation(spark, as_if_huge, limit):
    rng = random.Random(limit)
    edge_case_losses = [1.0, 2.0, 3.0, None, math.nan, math.inf, -math.inf]
    runs = [
        {
            10 * n: rng.choice(edge_case_losses)
            for n in rng.sample(range(1, 20), rng.randint(1, 9))
        }
        for _ in range(30)
    ]
    runs += [
        {10 * n: rng.gauss(-n / 30, 1) for n in range(1, 300)},
        {10 * n: float(n) for n in range(1, 200)},
    ]
    rows = [
        (0, run_id, step, loss)
        for run_id, losses in enumerate(runs)
        for step, loss in losses.items()
    ]
    result_df = checkpoint_lifetimes(
        frame(spark, rows, LOG_SCHEMA), save_steps=10, limit=limit
    )
    expected = [
        (run_id, *row)
        for run_id, losses in enumerate(runs)
        for row in simulate_checkpoint_retention(losses, limit)
    ]
    assert to_sorted_tuples(result_df.drop("eval_loss")) == expected


def test_saves_only_at_positive_multiples_of_save_steps_and_uses_latest_evaluation(
    spark,
):
    ignored_rows = [
        (1, 7, 0, 0.0),
        (2, 7, -50, 0.0),
        (3, 7, 75, 0.0),
        (4, 7, 100, 0.0),
        (999, 7, 200, None),
    ]
    assert to_sorted_tuples(
        checkpoint_lifetimes(
            frame(spark, FIVE_CHECKPOINTS * 2 + ignored_rows, LOG_SCHEMA)
        )
    ) == [
        (7, 50, 2.0, 50, 200),
        (7, 100, 3.0, 50, 150),
        (7, 150, 4.0, 50, 250),
        (7, 200, 1.0, 200, None),
        (7, 250, 5.0, 200, None),
    ]


def test_rejects_limit_too_small_for_best_and_latest_checkpoints(spark):
    with pytest.raises(ValueError, match="best and the latest"):
        checkpoint_lifetimes(frame(spark, FIVE_CHECKPOINTS, LOG_SCHEMA), limit=1)


def test_retention_lists_only_expired_checkpoints_without_modifying_store(
    spark, tmp_path, remote_folder
):
    store = tmp_path / "my store" / "7" / "checkpoint-50"
    paths = [
        f"run-7/checkpoint-{step}/weights" for step in (50, 150, 200, 250, 300)
    ] + ["8/checkpoint-50/weights"]
    paths += [
        "run-7/checkpoint-50/state/moments",
        "run-7/checkpoint-100-keep/weights",
        "run-7/x/checkpoint-100/y",
    ]
    for path in paths:
        (store / path).parent.mkdir(parents=True, exist_ok=True)
        (store / path).write_text("1234")
    original_listing = sorted(store.rglob("*"))
    store_uri = f"{remote_folder}/{store.relative_to(tmp_path)}"
    log_path = write_file(tmp_path / "log.parquet", FIVE_CHECKPOINTS, LOG_SCHEMA)
    main(
        [
            "retention",
            f"--log={log_path}",
            f"--store={store_uri}",
            f"--output={tmp_path}/out",
        ]
    )

    assert to_sorted_tuples(spark.read.text(f"{tmp_path}/out/expired")) == [
        (f"{store_uri}/run-7/checkpoint-{n}",) for n in (150, 50)
    ]
    assert to_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/out/stored"),
        "run_id",
        "step",
        "n_bytes",
        "status",
    ) == [
        (7, 50, 8, "expired"),
        (7, 150, 4, "expired"),
        (7, 200, 4, "kept"),
        (7, 250, 4, "kept"),
        (7, 300, 4, "unlogged"),
        (8, 50, 4, "unlogged"),
    ]
    assert sorted(store.rglob("*")) == original_listing


def test_empty_log_and_store_return_empty_tables(spark, tmp_path):
    (tmp_path / "store").mkdir()
    plan = plan_retention(
        frame(spark, [], LOG_SCHEMA),
        str(tmp_path / "out"),
        store=str(tmp_path / "store"),
    )
    assert (plan.lifetimes.count(), plan.stored.count()) == (0, 0)
