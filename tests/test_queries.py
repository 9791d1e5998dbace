"""Test the catalog queries against their reference SQL, using sample tables with edge-case rows added."""

import importlib
import re

import pytest

from tests.helpers import (
    UNSCALABLE_PLAN_PATTERN,
    assert_same_rows,
    get_physical_plan,
    run_duckdb_query,
)
from tuneloom.queries.catalog import named_queries

QUERIES = named_queries()
STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(
            importlib.import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}
SIZE_DEPENDENT_QUERIES = [
    "drop_reasons",
    "duplicate_rows",
    "early_stop_step",
    "encode_prompt_batches",
    "example_losses",
    "loss_spikes",
    "middle_row",
    "pack_sequences",
    "packing_savings",
    "pad_batches",
    "prune_checkpoints",
    "render_conversation_parts",
    "render_conversations",
    "response_only_labels",
    "run_leaderboard",
    "run_summary",
    "scan_parquet_in_order",
    "train_eval_gap",
    "training_metrics_report",
]


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(spark, data_dir, stored_plans, name):
    result_df = QUERIES[name](spark, data_dir)
    assert not re.search(
        UNSCALABLE_PLAN_PATTERN, "".join([*stored_plans, get_physical_plan(result_df)])
    )
    assert_same_rows(result_df, run_duckdb_query(data_dir, STATEMENTS[name]))


@pytest.mark.parametrize("name", SIZE_DEPENDENT_QUERIES)
def test_large_table_code_path_matches_reference_sql(
    spark, data_dir, as_if_huge, stored_plans, name
):
    result_df = QUERIES[name](spark, data_dir)
    assert not re.search(
        UNSCALABLE_PLAN_PATTERN, "".join([*stored_plans, get_physical_plan(result_df)])
    )
    assert_same_rows(result_df, run_duckdb_query(data_dir, STATEMENTS[name]))


@pytest.mark.parametrize("name", QUERIES)
def test_query_accepts_empty_tables(spark, empty_dir, name):
    rows = QUERIES[name](spark, empty_dir).toArrow().to_pylist()
    if name in STATEMENTS:
        assert_same_rows(rows, run_duckdb_query(empty_dir, STATEMENTS[name]))
