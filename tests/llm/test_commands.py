"""End-to-end CLI tests from pages to shards, and checks of query results against reference SQL and of query plans."""

import random
import re

import pytest

from tests.helpers import (
    UNSCALABLE_PLAN_PATTERN,
    assert_same_rows,
    get_physical_plan,
    run_duckdb_query,
    to_sorted_tuples,
    write_file,
)
from tests.llm.corpora import PAGES_SCHEMA, DOCS_WITH_SOURCE_SCHEMA, generate_text
from tuneloom.cli import build_parser, main
from tuneloom.llm import commands, queries, queries_sql


@pytest.fixture
def run(spark, tmp_path):
    def run_command(name: str, input_path: str, *options: str) -> str:
        main(
            [name, "--input", input_path, "--output", f"{tmp_path}/{name}", *options],
            build_parser("", "", commands),
        )
        return f"{tmp_path}/{name}"

    return run_command


def test_pipeline_converts_pages_to_clean_shards(spark, run, tmp_path):
    rng = random.Random(1)
    # The password is a dummy test value.
    texts = [
        generate_text(rng, 40),
        f"{generate_text(rng, 40)} password=made-up-value",
        generate_text(rng, 40),
        "Too short.",
    ]
    rows = [
        (i, "u", f"<nav><a href=/>Home</a></nav><article><p>{text}", i, "web")
        for i, text in enumerate(texts)
    ]
    output_dir = run(
        "extract-text",
        write_file(
            tmp_path / "pages.parquet",
            rows,
            f"{PAGES_SCHEMA}, doc_id long, source string",
        ),
    )
    benchmark_path = write_file(
        tmp_path / "benchmark.parquet", [(1, texts[2])], "item_id long, text string"
    )
    output_dir = run(
        "decontaminate",
        run("redact", run("filter-quality", output_dir)),
        "--benchmark",
        benchmark_path,
    )
    output_dir = run(
        "shard",
        run("mix", output_dir, "--weight=web=1", "--scale=2"),
        "--max-bytes=600",
    )
    shards_df = spark.read.parquet(output_dir)
    assert to_sorted_tuples(shards_df, "text") == sorted(
        [(texts[0],), (texts[1].replace("made-up-value", "[SECRET]"),)] * 2
    )
    assert shards_df.select("shard").distinct().count() == 2


def test_deduplicates_documents_lines_and_passages(spark, run, tmp_path):
    rng = random.Random(2)
    line = generate_text(rng, 6)
    bodies = [generate_text(rng, 30) for _ in range(3)]
    rows = [
        (0, f"{line}\n{bodies[0]}"),
        (1, f"{line}\n{bodies[1]}"),
        (2, f"{line}\n{bodies[2]}{'!' * 51}"),
        (3, bodies[0]),
    ]
    output_dir = run(
        "dedup-documents",
        write_file(
            tmp_path / "in.parquet",
            [(*row, "web") for row in rows],
            DOCS_WITH_SOURCE_SCHEMA,
        ),
    )
    output_dir = run(
        "dedup-passages",
        run("dedup-lines", output_dir, f"--runs={tmp_path}/runs"),
        "--min-bytes=50",
    )
    mixed_df = spark.read.parquet(run("mix", output_dir, "--weight=web=1", "--scale=1"))
    assert to_sorted_tuples(mixed_df) == [
        (0, bodies[0], "web"),
        (1, bodies[1], "web"),
        (2, f"{line}\n{bodies[2]}", "web"),
    ]


def test_warc_export_import_round_trip(spark, run, tmp_path):
    archive_dir = run(
        "archive-pages",
        write_file(
            tmp_path / "pages.parquet", [(1, "u", "x"), (2, "u", "x")], PAGES_SCHEMA
        ),
    )
    imported_dir = run("import-warc", run("export-warc", archive_dir))
    assert to_sorted_tuples(
        spark.read.parquet(f"{imported_dir}/heads")
    ) == to_sorted_tuples(spark.read.parquet(f"{archive_dir}/heads"))


def test_saved_model_extracts_documents_from_archive(spark, run, tmp_path):
    text = generate_text(random.Random(4), 40)
    rows = [
        (1, "https://example.org/a", f"<nav><a href=/>Home</a></nav><article><p>{text}")
    ]
    pages_dir = run(
        "export-pages",
        run(
            "archive-pages", write_file(tmp_path / "pages.parquet", rows, PAGES_SCHEMA)
        ),
    )
    main(
        ["train-extraction", f"--output={tmp_path}/model"],
        build_parser("", "", commands),
    )
    docs_dir = run(
        "filter-quality", run("extract-text", pages_dir, f"--model={tmp_path}/model")
    )
    assert to_sorted_tuples(
        spark.read.parquet(docs_dir), "doc_id", "source", "text"
    ) == [(1, "example.org", text)]


def test_search_and_infill_run_on_filtered_documents(spark, run, tmp_path):
    rng = random.Random(3)
    rows = [
        (i, generate_text(rng, 30).replace(" ", " " if i % 2 else "$$ "), i % 2)
        for i in range(60)
    ]
    docs_path = write_file(
        tmp_path / "docs.parquet", rows, "doc_id long, text string, quality int"
    )
    filtered_dir = run(
        "apply-filter",
        docs_path,
        "--model",
        run("train-filter", docs_path, "--labels", docs_path),
    )
    items_path = write_file(
        tmp_path / "items.parquet", [(1, rows[7][1])], "item_id long, text string"
    )
    results_dir = run(
        "search", items_path, "--index", run("index", filtered_dir), "--top=1"
    )
    assert to_sorted_tuples(spark.read.parquet(results_dir), "item_id", "doc_id") == [
        (1, 7)
    ]
    infill_dir = run(
        "infill",
        filtered_dir,
        "--percent=100",
        "--spm-percent=0",
        "--sentinels",
        "[p]",
        "[m]",
        "[s]",
    )
    assert [
        (i, text[:3])
        for i, text in to_sorted_tuples(
            spark.read.parquet(infill_dir), "doc_id", "text"
        )
    ] == [(i, "[p]") for i in range(1, 60, 2)]


@pytest.mark.parametrize(
    "query",
    [
        query
        for name, query in vars(queries).items()
        if name.upper() in vars(queries_sql)
    ],
)
def test_query_matches_reference_sql(spark, sample_dir, stored_plans, query):
    result_df = query(spark, sample_dir)
    sql = getattr(queries_sql, query.__name__.upper())
    assert not re.search(
        UNSCALABLE_PLAN_PATTERN, "".join([*stored_plans, get_physical_plan(result_df)])
    )
    assert_same_rows(result_df, run_duckdb_query(sample_dir, sql))


@pytest.mark.parametrize(
    "query", [queries.quality_verdicts, queries.frequent_lines, queries.source_mixture]
)
def test_native_operator_plans_have_no_python_execution(
    spark, sample_dir, stored_plans, query
):
    final_plan = get_physical_plan(query(spark, sample_dir))
    assert not re.search(
        "Python|Arrow|Pandas|ExistingRDD", "".join([*stored_plans, final_plan])
    )
