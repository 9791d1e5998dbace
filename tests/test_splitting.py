"""Test that dataset splits and epoch shuffles are exact, deterministic and independent of ID order."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit, xxhash64

from tests.helpers import frame, get_physical_plan, run_duckdb_query, to_sorted_tuples
from tuneloom.defaults import TRAINING_HOLDOUTS
from tuneloom.operators.batching import shuffle_epochs
from tuneloom.operators.splitting import assign_splits, holdout_sizes
from tuneloom.queries import datasets


@pytest.mark.parametrize(
    ("n_rows", "sizes"),
    [
        (0, [0, 0]),
        (1, [1, 0]),
        (10, [1, 2]),
        (30, [3, 5]),
        (100, [10, 16]),
        (1000, [100, 151]),
    ],
)
def test_holdout_sizes(n_rows, sizes):
    assert holdout_sizes(n_rows, TRAINING_HOLDOUTS) == sizes


def test_rejects_holdout_fraction_above_one():
    with pytest.raises(ValueError, match="share"):
        holdout_sizes(10, [("val", 20)])


def test_splits_match_global_sort_by_seeded_hash(spark):
    splits_df = assign_splits(spark.range(0, 3 * 40_000, 3), "id")
    splits_in_hash_order = (
        splits_df.orderBy(xxhash64(lit(42), "id")).toArrow()["split"].to_pylist()
    )
    assert splits_in_hash_order == ["test"] * 4000 + ["val"] * 6002 + ["train"] * 29_998
    assert "Exchange" not in get_physical_plan(splits_df)


def test_split_assignment_depends_on_seed_not_row_order_or_partitioning(spark):
    df = spark.range(1000)
    baseline = to_sorted_tuples(assign_splits(df, "id"))
    assert baseline == to_sorted_tuples(
        assign_splits(spark.range(999, -1, -1, 5), "id")
    )
    assert baseline != to_sorted_tuples(assign_splits(df, "id", seed=43))
    assert 400 < np.mean([key for key, split in baseline if split == "test"]) < 600


@pytest.mark.parametrize(
    ("keys", "expected"),
    [([], {}), ([""], {"test": 1}), (["é", "e"], {"test": 1, "val": 1})],
)
def test_splits_tiny_tables_with_string_keys(spark, keys, expected):
    splits_df = assign_splits(
        frame(spark, [(key,) for key in keys], "key string"), "key"
    )
    assert Counter(split for _, split in to_sorted_tuples(splits_df)) == expected


@pytest.mark.parametrize(
    ("query", "holdouts"),
    [
        (datasets.split_train_val, [("val", 0.2)]),
        (datasets.split_train_val_test, [("test", 0.1), ("val", 0.1667)]),
    ],
)
def test_each_qa_pair_is_assigned_to_exactly_one_split(
    spark, data_dir, query, holdouts
):
    assignments = to_sorted_tuples(query(spark, data_dir))
    assert [key for key, _ in assignments] == sorted(
        row["pair_id"] for row in run_duckdb_query(data_dir, "FROM qa_dataset")
    )
    sizes = Counter(split for _, split in assignments)
    assert [sizes[name] for name, _ in holdouts] == holdout_sizes(
        len(assignments), holdouts
    )


def test_each_epoch_is_reshuffled_and_split_into_batches_and_steps(
    spark, data_dir, as_if_huge
):
    actual = to_sorted_tuples(
        datasets.epoch_batches(spark, data_dir),
        "epoch",
        "position",
        "batch_no",
        "step",
        "example_id",
    )
    examples = run_duckdb_query(
        data_dir, "FROM token_rows WHERE split_name = 'train' AND len(input_ids) > 0"
    )
    n = len(examples)
    steps_per_epoch = -(-n // 16)
    assert [row[:4] for row in actual] == [
        (epoch, pos, pos // 4, (epoch - 1) * steps_per_epoch + pos // 16 + 1)
        for epoch in (1, 2, 3)
        for pos in range(n)
    ]
    epoch_orders = {
        tuple(row[4] for row in actual if row[0] == epoch) for epoch in (1, 2, 3)
    }
    assert [sorted(order) for order in epoch_orders] == [
        sorted(row["example_id"] for row in examples)
    ] * 3


def test_epoch_shuffle_is_independent_of_row_order_and_partitioning(spark):
    assert to_sorted_tuples(shuffle_epochs(spark.range(50), "id")) == to_sorted_tuples(
        shuffle_epochs(spark.range(49, -1, -1, 3), "id")
    )
