"""Test sliced windows and salted joins against plain Python references on heavily skewed tables."""

import random
import re
from collections import Counter
from datetime import timedelta
from itertools import groupby

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.helpers import (
    frame,
    get_physical_plan,
    settings,
    to_sorted_tuples,
    write_file,
)
from tests.odd_rows import NOON
from tuneloom.operators.joins import (
    broadcast_if_small,
    skew_aware_join,
    build_key_prefilter,
)
from tuneloom.operators.ordering import (
    SLICE_COLUMN,
    Ordering,
    group_sum,
    assign_chunks,
    max_before,
    min_before,
    row_at,
    rows_before,
    sum_before,
    with_position,
)
from tuneloom.operators.rendering import render_parts, render_turns
from tuneloom.operators.training_log import evaluation_gaps, loss_series, spikes
from tuneloom.sources.tables import SCHEMAS
from tuneloom.runtime.session import shuffle_partitions

SCHEMA = "team string, at timestamp, value bigint"


def generate_skewed_rows(n_rows=400):
    rng = random.Random(1)
    teams = ["hot"] * 8 + [None, None, "", 'q"\\é', "z"]
    return [
        (
            rng.choice(teams),
            NOON + timedelta(microseconds=micros),
            rng.choice([None, *range(-50, 50)]),
        )
        for micros in rng.sample(range(2000), n_rows)
    ]


def group_by_team(rows):
    sorted_rows = sorted(rows, key=lambda row: (repr(row.team), row.at))
    return [list(group) for _, group in groupby(sorted_rows, key=lambda row: row.team)]


def test_window_aggregates_carry_across_slices(spark, as_if_huge):
    df = frame(spark, generate_skewed_rows(), SCHEMA)
    measures = {
        "place": rows_before(),
        "so_far": sum_before("value"),
        "least": min_before("value"),
        "most": max_before("value"),
        "total": group_sum("value"),
    }
    windowed_df = Ordering.of(df, ["team"], ["at"]).measure(df, **measures)
    actual = windowed_df.withColumn("task", spark_partition_id()).collect()
    assert len(actual) == 400
    for group in group_by_team(actual):
        total = sum(row.value or 0 for row in group)
        for position, row in enumerate(group):
            preceding = [
                other.value for other in group[:position] if other.value is not None
            ]
            expected = [
                position,
                sum(preceding),
                min(preceding, default=None),
                max(preceding, default=None),
                total,
            ]
            assert [row[name] for name in measures] == expected
    assert max(Counter(row.task for row in actual).values()) < 1.3 * len(
        actual
    ) / shuffle_partitions(spark)


@pytest.mark.parametrize("size", [1, 9, 1000])
def test_chunks_are_consecutive_and_do_not_span_slices(spark, as_if_huge, size):
    actual = assign_chunks(
        frame(spark, generate_skewed_rows(), SCHEMA), ["team"], ["at"], size, "chunk"
    ).collect()
    for group in group_by_team(actual):
        assert [row.chunk for row in group] == [
            position // size for position in range(len(group))
        ]
        assert (
            len({(row.chunk, row[SLICE_COLUMN]) for row in group})
            == group[-1].chunk + 1
        )


def test_positions_follow_sort_order_for_float_edge_cases(spark, as_if_huge):
    scores = [
        None,
        float("-inf"),
        -1e-300,
        0.1,
        0.1 + 2**-55,
        float("inf"),
        float("nan"),
    ]
    df = frame(
        spark,
        [(i, scores[i // 10]) for i in reversed(range(70))],
        "id int, score double",
    )
    assert to_sorted_tuples(
        with_position(df, [], ["score", "id"]), "id", "position"
    ) == [(i, i) for i in range(70)]


@pytest.mark.parametrize(
    ("position", "expected"), [(0, [(0,)]), (3, [(15,)]), (59, [(295,)]), (60, [])]
)
def test_row_at_returns_row_at_sorted_position(spark, as_if_huge, position, expected):
    assert (
        to_sorted_tuples(row_at(spark.range(295, -1, -5), "id", position)) == expected
    )


@pytest.mark.parametrize("operator", [loss_series, spikes, evaluation_gaps])
def test_sliced_log_requires_only_one_full_scan(spark, tmp_path, as_if_huge, operator):
    records = [(step, max(step, 200), step, None, 2.0, None) for step in range(300)]
    log_df = spark.read.parquet(
        write_file(tmp_path / "log.parquet", records, SCHEMAS["train_log"])
    )
    scans = re.findall(r"PushedFilters: .*", get_physical_plan(operator(log_df)))
    assert len(scans) > 1
    assert (
        len([scan for scan in scans if not re.search(r"(In|EqualTo)\(run_id", scan)])
        == 1
    )


def test_wide_rows_get_more_slices(spark, as_if_huge):
    df = spark.range(1000)
    assert len(Ordering.of(df, [], ["id"]).cuts) == 7
    assert len(Ordering.of(df, [], ["id"], row_bytes=8 << 20).cuts) == 30


def test_long_conversation_is_rendered_in_parts_across_partitions(spark, as_if_huge):
    # Synthetic turns, most of which share the same conversation ID and turn number.
    rows = [(max(i - 280, 0), 1, "user", f"text {i}") for i in range(300)]
    turns_df = frame(spark, rows, SCHEMAS["conversations"])
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        parts = to_sorted_tuples(
            render_parts(turns_df, part_turns=10).withColumn(
                "task", spark_partition_id()
            )
        )
    concatenated = [
        (key, "".join(part[3] for part in group))
        for key, group in groupby(parts, lambda part: part[0])
    ]
    assert concatenated == to_sorted_tuples(
        render_turns(turns_df), "conv_id", "rendered"
    )
    assert len({part[4] for part in parts if part[0] == 0}) > 4


def test_skew_aware_join_spreads_hot_key_across_partitions(spark, as_if_huge):
    df = frame(spark, generate_skewed_rows(), SCHEMA)
    sizes = Counter(team for team, _, _ in generate_skewed_rows())
    sizes_df = frame(spark, sizes.items(), "team string, size int")
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        actual = (
            skew_aware_join(df, sizes_df, "team", "size", "at")
            .withColumn("task", spark_partition_id())
            .collect()
        )
    assert Counter(row.team for row in actual) == sizes
    assert all(row.size == sizes[row.team] for row in actual)
    assert max(Counter(row.task for row in actual).values()) < sizes["hot"] / 2


def test_only_small_tables_are_broadcast(spark, as_if_huge):
    df = spark.range(10)
    assert "Broadcast" in get_physical_plan(
        df.join(broadcast_if_small(spark.range(1)), "id")
    )
    assert "Broadcast" not in get_physical_plan(
        df.join(broadcast_if_small(spark.range(2)), "id")
    )
    assert to_sorted_tuples(build_key_prefilter(spark.range(4, 5))(df)) == [(4,)]
    candidates = to_sorted_tuples(
        build_key_prefilter(spark.range(20))(spark.range(1000))
    )
    assert candidates[:20] == [(key,) for key in range(20)] and len(candidates) < 500
