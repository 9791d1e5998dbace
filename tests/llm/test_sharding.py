import random
from collections import Counter

import xxhash

from tests.helpers import frame, to_sorted_tuples, write_file
from tests.llm.corpora import (
    DOCS_SCHEMA,
    DOCS_WITH_SOURCE_SCHEMA,
    documents,
    sort_rows,
    generate_text,
)
from tuneloom.llm import queries, sharding
from tuneloom.llm.sharding import (
    SHARD_BYTES,
    assign_shards,
    find_document,
    read_shard_directory,
    write_shards,
)


def brute_force_shards(
    rows: list[tuple], max_bytes: int, shard: int = 1
) -> list[tuple]:
    """Assign shards by recursively splitting oversized hash buckets, one at a time."""
    if (
        len(rows) < 2
        or sum(len((text or "").encode()) for _, text in rows) <= max_bytes
    ):
        return [(doc_id, shard) for doc_id, _ in rows]
    buckets = [], []
    for row in rows:
        buckets[
            xxhash.xxh64_intdigest(str(row[0]).encode(), seed=42)
            >> 64 - shard.bit_length()
            & 1
        ].append(row)
    return sorted(
        brute_force_shards(buckets[0], max_bytes, 2 * shard)
        + brute_force_shards(buckets[1], max_bytes, 2 * shard + 1)
    )


def test_splits_only_oversized_buckets_and_writes_one_file_per_shard(spark, tmp_path):
    rng = random.Random(1)
    path = str(tmp_path / "shards")
    rows = [(i, "é" + generate_text(rng, rng.randrange(30))) for i in range(2000)]
    rows += [(-1, None), (-2, ""), (-3, "x" * 10_000), (-4, "x" * 30_000)]
    expected = brute_force_shards(rows, 10_000)
    assert (
        to_sorted_tuples(
            write_shards(documents(spark, rows), path, 10_000), "doc_id", "shard"
        )
        == expected
    )
    directory = to_sorted_tuples(read_shard_directory(spark, path))
    assert [shard for shard, _, _ in directory] == sorted(
        {shard for _, shard in expected}
    )
    assert [n_bytes for _, _, n_bytes in directory if n_bytes > 10_000] == [30_000]
    assert len(list(tmp_path.glob("shards/shard=*/*.parquet"))) == len(directory)
    assert to_sorted_tuples(find_document(spark, path, 77), "doc_id", "text") == [
        rows[77]
    ]


def test_splits_skewed_duplicate_and_null_ids_and_colocates_small_groups(spark):
    rows = (
        [(1, "x" * 30)] * 100
        + [(None, "y" * 30)] * 50
        + [(2, "z" * 10)] * 3
        + [(3, None)]
    )
    docs_df = documents(spark, rows).withColumnRenamed("key", "shard")
    sharded_df = assign_shards(docs_df, 100)
    assert sharded_df.columns == docs_df.columns
    assignments = to_sorted_tuples(sharded_df, "doc_id", "text", "shard")
    shard_sizes = Counter()
    for _, text, shard in assignments:
        shard_sizes[shard] += len(text or "")
    assert [row[:2] for row in assignments] == sort_rows(rows)
    assert max(shard_sizes.values()) <= 100
    assert len({shard for doc_id, _, shard in assignments if doc_id == 2}) == 1


def test_find_document_returns_all_rows_for_single_and_multi_shard_ids(spark, tmp_path):
    rows = [(1, "x" * 30)] * 12 + [(None, "y" * 30)] * 9 + [(2, "z" * 10)] * 3
    path = str(tmp_path / "shards")
    write_shards(documents(spark, rows), path, 100)
    assert [
        find_document(spark, path, doc_id).count() for doc_id in (1, None, 2, 3)
    ] == [12, 9, 3, 0]


def test_shard_assignment_for_skewed_ids_is_independent_of_partitioning(
    spark, as_if_huge
):
    rows = [(1, "xyz"[i % 3] * 30, f"source {i % 20}") for i in range(90)]
    first_df, second_df = (
        frame(spark, data, DOCS_WITH_SOURCE_SCHEMA).repartition(n)
        for data, n in [(rows, 1), (rows[::-1], 5)]
    )
    assert to_sorted_tuples(assign_shards(first_df, 200)) == to_sorted_tuples(
        assign_shards(second_df, 200)
    )


def test_sharded_documents_query_splits_corpus_above_default_limit(spark, tmp_path):
    rows = [(i, "x" * (SHARD_BYTES // 10)) for i in range(25)]
    write_file(tmp_path / "documents.parquet", rows, DOCS_SCHEMA)
    actual = to_sorted_tuples(
        queries.sharded_documents(spark, str(tmp_path)), "doc_id", "shard"
    )
    assert (
        actual == brute_force_shards(rows, SHARD_BYTES)
        and len({shard for _, shard in actual}) >= 3
    )


def test_default_shard_size_doubles_as_corpus_grows(spark, monkeypatch):
    corpus_sizes = [0, 1 << 40, (1 << 40) + 1, 10**13, 10**14, 10**16]
    assert [sharding.default_shard_bytes(size) >> 20 for size in corpus_sizes] == [
        16,
        16,
        32,
        256,
        1024,
        1024,
    ]
    monkeypatch.setattr(sharding, "SHARD_BYTES", 100)
    monkeypatch.setattr(sharding, "_MANY_SHARDS", 8)
    rows = [(i, "x" * 30) for i in range(100)]
    assert to_sorted_tuples(
        assign_shards(documents(spark, rows)), "doc_id", "shard"
    ) == brute_force_shards(rows, 400)


def test_empty_input_writes_no_shards(spark, tmp_path):
    assert write_shards(documents(spark, []), str(tmp_path / "shards")).count() == 0
    assert read_shard_directory(spark, str(tmp_path / "shards")).count() == 0


def test_sharded_documents_query_returns_every_document(spark, sample_dir):
    rows = to_sorted_tuples(
        queries.read_corpus_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    total_bytes = sum(len(text.encode()) for _, text in rows)
    expected = [
        (doc_id, len(text.encode()), 1, 0, total_bytes) for doc_id, text in rows
    ]
    assert to_sorted_tuples(queries.sharded_documents(spark, sample_dir)) == expected
