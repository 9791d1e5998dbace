import hashlib
import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from tests.helpers import frame, get_physical_plan, settings, to_sorted_tuples
from tests.llm.corpora import DOCS_SCHEMA, documents, sort_rows, generate_text
from tuneloom.llm import queries
from tuneloom.llm.arrays import Words
from tuneloom.llm.decontamination import (
    Contamination,
    benchmark_overlap,
    drop_contaminated,
    scan,
)
from tuneloom.llm.decontamination.wu_manber import Searcher

ITEMS_SCHEMA = "item_id long, text string"


def split_words(text: str | None) -> tuple[bytes, ...]:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force_contamination(
    rows: list[tuple], items: list[tuple], ngram_size: int = 13
) -> list[tuple]:
    item_ids_by_ngram = {}
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - ngram_size + 1, bool(words))):
            item_ids_by_ngram.setdefault(words[start : start + ngram_size], set()).add(
                item_id
            )
    results = []
    for doc_id, text in rows:
        words = split_words(text)
        hits = set()
        matched_ids = set()
        for length in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - length + 1):
                if words[start : start + length] in item_ids_by_ngram:
                    hits.update(range(start, start + length))
                    matched_ids |= item_ids_by_ngram[words[start : start + length]]
        contaminated = bool(hits) and 20 * len(hits) >= len(words)
        results.append(
            (
                doc_id,
                len(words),
                sorted(hits),
                sorted(map(str, matched_ids - {None})),
                contaminated,
            )
        )
    return sort_rows(results)


def search(texts: list, items: list[str], ngram_size: int) -> list[tuple]:
    searcher = Searcher.of(
        pa.array(map(str, range(len(items))), pa.string()),
        pa.array(items, pa.string()),
        ngram_size,
    )
    return [
        tuple(result.values())
        for result in searcher.search(pa.array(texts, pa.string())).to_pylist()
    ]


@given(
    st.lists(st.none() | st.text("aAb ,", max_size=400), min_size=1),
    st.lists(st.text("ab é"), max_size=6),
)
def test_search_matches_brute_force(texts, items):
    expected = brute_force_contamination(
        list(enumerate(texts)), list(enumerate(items)), 5
    )
    assert search(texts, items, 5) == [row[1:4] for row in expected]


def test_wu_manber_shifts_skip_most_words(monkeypatch):
    rng = random.Random(1)
    hash_counts = []
    original_hashes = Words.hashes
    searcher = Searcher.of(pa.array(["1"]), pa.array([generate_text(rng, 40)]), 13)
    monkeypatch.setattr(
        Words,
        "hashes",
        lambda self, indices: hash_counts.append(len(indices))
        or original_hashes(self, indices),
    )
    searcher.search(pa.array([generate_text(rng, 30_000)]))
    assert sum(hash_counts) < 10_000


def test_hash_collisions_do_not_cause_false_matches(monkeypatch):
    original_hashes = Words.hashes
    monkeypatch.setattr(
        Words, "hashes", lambda self, indices: original_hashes(self, indices) * 0
    )
    assert search(["a b c d x b c d e"], ["b c d e", "a b c e"], 4) == [
        (9, [5, 6, 7, 8], ["0"])
    ]


@pytest.mark.parametrize(
    "limits", [{}, {"block_bytes": 200}, {"block_bytes": 200, "pass_bytes": 1}]
)
def test_edge_cases_match_brute_force_with_single_and_multiple_blocks(spark, limits):
    rng = random.Random(2)
    item_words = generate_text(rng, 30).split()
    excerpt = " ".join(item_words[3:16])
    items = [(9, " ".join(item_words)), (10, excerpt), (10, "Zwölf"), (10, "Zwölf")]
    items += [(None, "no name"), (11, None), (12, "?!")]
    rows = [
        (1, None),
        (2, ""),
        (3, excerpt.upper().replace(" ", "_-")),
        (4, " ".join(item_words[:12])),
        (5, "ZWÖLF zwölfte"),
    ]
    rows += [
        (6, f"{excerpt} {generate_text(rng, 247)}"),
        (7, f"{excerpt} {generate_text(rng, 248)}"),
    ]
    rows += [
        (8, f"{generate_text(rng, 90_000)} {excerpt}"),
        (None, "no name, zWölf"),
        (9, "zwölf"),
        (9, "zwölf"),
    ]
    rows += [(20, " ".join(item_words[:6])), (21, " ".join(item_words[6:18]))]
    docs = documents(spark, rows)
    benchmark_df = frame(spark, items, ITEMS_SCHEMA)
    config = Contamination(**limits)
    assert to_sorted_tuples(
        benchmark_overlap(docs, benchmark_df, config)
    ) == brute_force_contamination(rows, items)
    clean_df = drop_contaminated(docs, benchmark_df, config)
    assert clean_df.columns == docs.columns
    assert [row[0] for row in to_sorted_tuples(clean_df, "doc_id")] == [
        1,
        2,
        4,
        5,
        7,
        8,
        20,
        21,
    ]


def test_duplicate_texts_do_not_skew_partitions_with_multiple_benchmark_blocks(
    spark, as_if_huge
):
    rng = random.Random(3)
    items = [(item_id, generate_text(rng, 20)) for item_id in range(4)]
    rows = [(doc_id, " ".join(text for _, text in items)) for doc_id in range(400)]
    one_pass_per_block = Contamination(block_bytes=300, pass_bytes=1)
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        overlap_df = benchmark_overlap(
            documents(spark, rows),
            frame(spark, items, ITEMS_SCHEMA),
            one_pass_per_block,
        )
        rows_with_partition_id = to_sorted_tuples(
            overlap_df.withColumn("task", spark_partition_id())
        )
    assert [row[:-1] for row in rows_with_partition_id] == brute_force_contamination(
        rows, items
    )
    assert max(Counter(row[-1] for row in rows_with_partition_id).values()) < 100


@pytest.mark.parametrize(
    "pass_bytes, blocks_by_pass", [(1 << 20, [5]), (160_000, [2, 2, 1])]
)
def test_each_pass_batches_blocks_up_to_memory_limit(
    spark, monkeypatch, pass_bytes, blocks_by_pass
):
    rng = random.Random(4)
    original_search = scan._search
    passes = []
    items = [(item_id, generate_text(rng, 40)[:92]) for item_id in range(40)]
    rows = [
        (doc_id, " ".join(text for _, text in rng.sample(items, doc_id % 4)))
        for doc_id in range(30)
    ]
    monkeypatch.setattr(
        scan,
        "_search",
        lambda text, searchers: passes.append(searchers)
        or original_search(text, searchers),
    )
    config = Contamination(block_bytes=1000, pass_bytes=pass_bytes)
    overlap_df = benchmark_overlap(
        documents(spark, rows), frame(spark, items, ITEMS_SCHEMA), config
    )
    assert to_sorted_tuples(overlap_df) == brute_force_contamination(rows, items)
    assert list(map(len, passes)) == blocks_by_pass
    assert all(
        sum(searcher.value.n_bytes for searcher in searchers) <= pass_bytes
        for searchers in passes
    )


def test_handles_empty_tables_and_filters_without_shuffle(spark):
    empty_benchmark_df = frame(spark, [], ITEMS_SCHEMA)
    assert benchmark_overlap(documents(spark, []), empty_benchmark_df).count() == 0
    clean_df = drop_contaminated(
        frame(spark, [(1, "a")], DOCS_SCHEMA), empty_benchmark_df
    )
    assert (
        "Exchange" not in get_physical_plan(clean_df)
        and get_physical_plan(clean_df).count("ArrowEvalPython") == 1
    )
    assert to_sorted_tuples(clean_df) == [(1, "a")]


def test_contamination_query_matches_brute_force(spark, sample_dir):
    rows = to_sorted_tuples(
        queries.read_corpus_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    items = to_sorted_tuples(queries.read_corpus_table(spark, sample_dir, "benchmark"))
    assert to_sorted_tuples(queries.benchmark_contamination(spark, sample_dir)) == [
        (
            doc_id,
            n_words,
            len(hits),
            len(matched_ids),
            hashlib.sha256(",".join(matched_ids).encode()).hexdigest(),
            contaminated,
        )
        for doc_id, n_words, hits, matched_ids, contaminated in brute_force_contamination(
            rows, items
        )
    ]
