"""Test quantiles, clipping and chart data against NumPy, and check the error bounds of approximate statistics."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql.functions import coalesce, col, exp, floor, lit, sin, when

from tests.helpers import frame, run_duckdb_query, to_sorted_tuples
from tuneloom.operators import distributions, sketches
from tuneloom.operators.clipper import FenceClipper
from tuneloom.operators.clipping import Fences, clip, fit_fences, fit_length_fences
from tuneloom.operators.quantiles import describe
from tuneloom.queries import profiling, profiling_sql, training_logs, training_logs_sql

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def make_value_counts(spark, **measures):
    rows = [
        (name, float(value), n)
        for name, values in measures.items()
        for value, n in Counter(values).items()
    ]
    return frame(spark, rows, "measure string, value double, n bigint")


def assert_within_rank_error(estimates, source_rows, group_cols, count_col, rank_error):
    groups = defaultdict(list)
    for row in source_rows:
        groups[tuple(row[name] for name in group_cols)].append(row["value"])
    assert len(estimates) == len(groups)
    for row in estimates:
        group = np.array(groups[tuple(row[name] for name in group_cols)])
        assert row[count_col] == len(group)
        assert group.min() <= row.q1 <= row.median <= row.q3 <= group.max()
        for name, p in QUARTILES.items():
            assert (group < row[name]).sum() <= (p + rank_error) * len(group) + 1
            assert (group <= row[name]).sum() >= (p - rank_error) * len(group) - 1


def test_describe_matches_numpy_on_skewed_data(spark, as_if_huge):
    finite = [*np.random.default_rng(0).normal(size=150).tolist(), *[0.25] * 100]
    df = frame(
        spark,
        [(x, None) for x in [*finite, None, math.nan, math.inf]],
        "`x.y` double, none int",
    )
    null_column_stats, value_column_stats = to_sorted_tuples(
        describe(df, ["x.y", "none"])
    )
    expected = [
        250,
        np.mean(finite),
        np.std(finite, ddof=1),
        *np.quantile(finite, [0, 0.25, 0.5, 0.75, 1]),
    ]
    assert value_column_stats[1:] == pytest.approx(expected)
    assert null_column_stats == ("none", 0, *[None] * 7)


@pytest.mark.parametrize("fit", [fit_fences, fit_length_fences])
def test_clipping_interpolates_quartiles_and_preserves_nulls(spark, fit):
    df = frame(
        spark, [(x, None) for x in [1, 2, 3, 4, 5, 100, None]], "x bigint, none bigint"
    )
    fences = fit(df, ["x", "none"])
    assert fences == {"x": Fences(-1.5, 8.5), "none": Fences()}
    assert [x for x, _ in to_sorted_tuples(clip(df, fences))] == [
        None,
        1,
        2,
        3,
        4,
        5,
        8.5,
    ]


def test_saved_pipeline_applies_fitted_fences(spark, tmp_path):
    train_df = frame(
        spark, [(x, None) for x in [1, 2, 3, 4, 5]], "x double, none double"
    )
    Pipeline(stages=[FenceClipper(inputCols=["x", "none"], whisker=0.5)]).fit(
        train_df
    ).save(str(tmp_path / "model"))
    test_df = frame(spark, [(-math.inf, 7), (2.5, 8), (99, 9)], "x double, none double")
    assert to_sorted_tuples(
        PipelineModel.load(str(tmp_path / "model")).transform(test_df)
    ) == [(1, 7), (2.5, 8), (5, 9)]


def test_histograms_match_numpy(spark):
    measures = {
        "constant": [1, 1],
        **{f"to {upper}": list(range(upper + 1)) for upper in (7, 62, 111, 300)},
    }
    actual = to_sorted_tuples(
        distributions.histogram(make_value_counts(spark, **measures))
    )
    for name, values in measures.items():
        counts, edges = np.histogram(values, 30)
        assert [row[2:] for row in actual if row[0] == name] == list(
            zip(edges, edges[1:], counts)
        )


def test_density_matches_gaussian_kde_and_requires_two_distinct_values(spark):
    values = np.array([1, 2, 2, 3, 9, 40])
    actual = np.array(
        to_sorted_tuples(
            distributions.density(
                make_value_counts(spark, a=values, flat=[4, 4], one=[1])
            ),
            "x",
            "density",
        )
    )
    grid = np.linspace(1, 40, 200)
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    kernels = np.exp(-(((grid[:, None] - values) / bandwidth) ** 2) / 2) / (
        bandwidth * math.sqrt(2 * math.pi)
    )
    np.testing.assert_allclose(actual, np.column_stack([grid, kernels.mean(axis=1)]))


def test_whiskers_end_at_data_points_and_never_inside_the_box(spark):
    box_plots_df = distributions.box_plots(
        make_value_counts(spark, a=[1, 2, 3, 4, 5, 100], b=[0, 100, 100, 100])
    )
    assert to_sorted_tuples(
        box_plots_df,
        "measure",
        "stage",
        "whisker_low",
        "whisker_high",
        "n_below",
        "n_above",
    ) == [
        ("a", "clipped", 1, 8.5, 0, 0),
        ("a", "raw", 1, 5, 0, 1),
        ("b", "clipped", 84.375, 100, 1, 0),
        ("b", "raw", 75, 100, 1, 0),
    ]


def test_approx_quartiles_stay_within_rank_error_across_partitions(spark):
    df = spark.range(0, 60_000, numPartitions=16).select(
        lit("all").alias("g"), exp(sin("id")).alias("value")
    )
    estimates = sketches.approx_quartiles(df, ["g"]).collect()
    assert_within_rank_error(estimates, df.toArrow().to_pylist(), ["g"], "n", 0.001)


def test_approx_length_fences_stay_within_rank_error(spark, data_dir):
    estimates = profiling.approx_length_fences(spark, data_dir).collect()
    assert_within_rank_error(
        estimates,
        run_duckdb_query(data_dir, profiling_sql.MEASURED_VALUES),
        ["measure"],
        "n",
        0.001,
    )
    assert all(
        Fences.around(row.q1, row.q3) == (row.lower_fence, row.upper_fence)
        for row in estimates
    )


def test_approx_loss_bands_stay_within_rank_error(spark, data_dir, as_if_huge):
    estimates = training_logs.approx_loss_bands(spark, data_dir).collect()
    losses = run_duckdb_query(data_dir, training_logs_sql.RECIPE_LOSSES)
    assert_within_rank_error(estimates, losses, ["recipe", "step"], "n_runs", 0.01)


def test_approx_distinct_questions_stay_within_tolerance(spark, data_dir):
    estimates = to_sorted_tuples(profiling.approx_distinct_questions(spark, data_dir))
    exact = sorted(
        tuple(row.values())
        for row in run_duckdb_query(data_dir, profiling_sql.DISTINCT_QUESTIONS)
    )
    assert [row[:3] for row in estimates] == [row[:3] for row in exact]
    assert [row[3] for row in estimates] == pytest.approx(
        [row[3] for row in exact], rel=0.05, abs=2
    )


def test_approx_distinct_total_deduplicates_across_groups(spark):
    df = spark.range(150_000).select(
        (col("id") % 3).alias("g"), floor(col("id") / 3).alias("value")
    )
    estimates = sketches.approx_distinct(df, "value", "g").collect()
    assert [row.n_distinct for row in estimates] == pytest.approx(
        [50_000] * 4, rel=0.05
    )


def test_frequent_values_finds_heavy_hitter_among_rare_values(spark):
    value = when(col("id") % 500 == 0, "on the limit").when(
        col("id") % 600 == 1, "below it"
    )
    df = spark.range(0, 30_000, numPartitions=5).select(
        coalesce(value, col("id").cast("string")).alias("v")
    )
    assert to_sorted_tuples(sketches.frequent_values(df, "v")) == [("on the limit", 60)]
