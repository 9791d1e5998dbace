import hashlib
import random
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from tests.helpers import get_physical_plan, settings, to_sorted_tuples
from tests.llm.corpora import documents, sort_rows, generate_text
from tuneloom.llm import queries
from tuneloom.llm.lines import LineRunStore, drop_frequent_lines, remove_frequent_lines
from tuneloom.runtime import files
from tuneloom.runtime.session import BUCKET_BYTES

NOTICE = "all rights are reserved"


def brute_force_line_dedup(rows: list[tuple]) -> list[tuple]:
    def normalize(line: str) -> str:
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(list)
    for doc_id, text in rows:
        for line_key in set(map(normalize, (text or "").split("\n"))):
            doc_ids_by_line[line_key].append(doc_id)
    frequent = {
        line_key: ids
        for line_key, ids in doc_ids_by_line.items()
        if len(line_key) >= 20 and len(ids) >= 3
    }
    canonical_doc_ids = {
        line_key: max(set(ids) - {None}, default=None)
        for line_key, ids in frequent.items()
    }
    results = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if canonical_doc_ids.get(normalize(line), doc_id) == doc_id
        ]
        results.append(
            (
                doc_id,
                len(lines),
                len(lines) - len(retained_lines),
                "\n".join(retained_lines),
            )
        )
    return sort_rows(results)


def test_edge_case_rows_match_brute_force(spark):
    rng = random.Random(1)
    long_text = "\n".join(generate_text(rng, 6) for _ in range(20_000))
    rows = [(1, None), (2, ""), (3, "\n\n"), (4, f" {NOTICE.upper()}\r\nown")]
    rows += [(5, f"{NOTICE}\n{NOTICE}"), (None, NOTICE)]
    rows += [(i, f"{'é' * 19}\n{'ü' * 20}\n{'ÖÄ'[i % 2] * 20}") for i in (6, 7, 8)] + [
        (9, "ö" * 20)
    ]
    rows += [(10, long_text), (11, long_text), (-12, long_text + "\nend")] + [
        (13, "a line of a repeated row")
    ] * 3
    assert to_sorted_tuples(
        remove_frequent_lines(documents(spark, rows))
    ) == brute_force_line_dedup(rows)


def test_many_batches_are_compacted_into_levels_of_sorted_runs(
    spark, as_if_huge, tmp_path
):
    rng = random.Random(2)
    line_pool = [generate_text(rng, 6) for _ in range(150)]
    rows = [
        (i, "\n".join([*rng.choices(line_pool, k=3), NOTICE * (i % 3 == 0)]))
        for i in range(140)
    ]
    store = LineRunStore(spark, str(tmp_path), fan_in=2)
    assert to_sorted_tuples(
        remove_frequent_lines(documents(spark, rows), store, n_batches=7)
    ) == brute_force_line_dedup(rows)
    assert store.levels() == [2, 1, 0]
    hashes_per_file = [
        pq.read_table(file)["hash"].to_pylist() for file in tmp_path.rglob("*.parquet")
    ]
    assert all(hashes == sorted(hashes) for hashes in hashes_per_file)
    # The notice is already frequent after the first batch, so later batches skip it. Only two compactions rewrite it.
    assert (
        sum(
            hashes.count(hashlib.md5(NOTICE.encode()).digest())
            for hashes in hashes_per_file
        )
        == 3
    )
    assert not spark.catalog.listTables(pattern="line_run*")


def test_incremental_load_includes_line_counts_from_earlier_loads(spark, tmp_path):
    def ingest(*ids: int) -> list[tuple]:
        docs = documents(spark, [(i, NOTICE) for i in ids])
        return to_sorted_tuples(
            remove_frequent_lines(
                docs, LineRunStore(spark, str(tmp_path)), 1, str(ids)
            ),
            "doc_id",
            "text",
        )

    assert ingest(1, 2) == ingest(1, 2) == [(1, NOTICE), (2, NOTICE)]
    assert ingest(3) == [(3, "")]
    with pytest.raises(ValueError, match="was built with"):
        LineRunStore(spark, str(tmp_path), min_docs=5)


@pytest.mark.parametrize(
    "changed", [{BUCKET_BYTES: 1000}, {"spark.sql.shuffle.partitions": 20}]
)
def test_store_rebuckets_as_data_or_cluster_grows_and_preserves_counts(
    spark, tmp_path, changed
):
    def make_batch(doc_id: int, n_lines: int):
        hashes_expr = (
            f"transform(sequence(1, {n_lines}), n -> md5(string(n))) AS hashes"
        )
        return spark.range(doc_id, doc_id + 1).selectExpr("id AS doc_id", hashes_expr)

    store = LineRunStore(spark, str(tmp_path))
    reader_store = LineRunStore(spark, str(tmp_path))
    store.add([make_batch(1, 400), make_batch(2, 300)])
    n_bytes = sum(
        files.folder_size(spark, store.output.locate(run))
        for run in store.output.latest().folders
    )
    min_buckets = n_bytes / 1000 if BUCKET_BYTES in changed else 11
    with settings(spark, changed):
        store.add([make_batch(3, 200)])
    assert 8 < min_buckets <= store.output.latest().notes[
        "n_buckets"
    ] < 2 * min_buckets and store.levels() == [0, 0]
    expected = sorted((hashlib.md5(str(n).encode()).digest(), 1) for n in range(1, 201))
    assert sorted(to_sorted_tuples(reader_store.frequent())) == expected


def test_drop_frequent_lines_preserves_columns_and_merges_runs_without_resorting(
    spark, as_if_huge, monkeypatch
):
    original_insert = DataFrameWriter.insertInto
    plans = []

    def record_plan_and_insert(writer: DataFrameWriter, table: str) -> None:
        plans.append(get_physical_plan(writer._df))
        original_insert(writer, table)

    monkeypatch.setattr(DataFrameWriter, "insertInto", record_plan_and_insert)
    docs = documents(
        spark, [(1, f"{NOTICE}\nown"), (2, NOTICE), (3, NOTICE), (4, None)]
    )
    deduplicated = drop_frequent_lines(docs, n_batches=2)
    assert (
        deduplicated.columns == docs.columns
        and "LeftAnti" in get_physical_plan(deduplicated)
        and "ShuffledHashJoin" not in get_physical_plan(deduplicated)
    )
    assert to_sorted_tuples(deduplicated, "doc_id", "text") == [
        (1, "own"),
        (2, ""),
        (3, NOTICE),
        (4, None),
    ]
    run_side_operators = re.findall(
        r"^ +\+- (\w+)", plans[1].partition("SortMergeJoin")[2], re.MULTILINE
    )
    assert run_side_operators == ["Project", "Filter", "FileScan"]


def test_empty_input_returns_no_rows(spark):
    assert remove_frequent_lines(documents(spark, [])).count() == 0


def test_query_matches_brute_force(spark, sample_dir):
    rows = to_sorted_tuples(
        queries.read_corpus_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    expected = [
        (*counts, hashlib.sha256(text.encode()).hexdigest())
        for *counts, text in brute_force_line_dedup(rows)
    ]
    assert to_sorted_tuples(queries.frequent_lines(spark, sample_dir)) == expected


def test_new_store_has_no_frequent_lines(spark, tmp_path):
    frequent = LineRunStore(spark, str(tmp_path / "runs")).frequent()
    assert (frequent.dtypes, frequent.count()) == (
        [("hash", "binary"), ("keeper", "bigint")],
        0,
    )


@pytest.mark.parametrize("fan_in", [2, 3])
def test_line_counts_are_summed_across_runs_and_during_compaction(
    spark, tmp_path, fan_in
):
    store = LineRunStore(spark, str(tmp_path), fan_in=fan_in)
    store.add(
        spark.range(*id_range).selectExpr(
            "id AS doc_id", "array(md5('line')) AS hashes"
        )
        for id_range in [(1, 3), (0, 1)]
    )
    assert to_sorted_tuples(store.frequent()) == [(hashlib.md5(b"line").digest(), 2)]
    assert [
        len(pq.read_table(store.output.locate(run)))
        for run in store.output.latest().folders
    ] == [1] * (fan_in - 1)
