import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.helpers import frame, to_sorted_tuples
from tests.llm.corpora import documents, sort_rows, generate_text
from tuneloom.llm.arrays import get_text_buffers
from tuneloom.llm.search import Bm25, SearchIndex, Sketching
from tuneloom.llm.search.ranking import TopKCollector
from tuneloom.llm.search.scoring import TermVectors

ITEMS_SCHEMA = "item_id long, text string"
TEXTS_STRATEGY = st.lists(
    st.lists(st.integers(0, 150), min_size=1).map(str), min_size=1, max_size=5
)


def count_terms(text: str | None) -> Counter:
    return Counter(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def brute_force_bm25(
    docs: list[tuple], items: list[tuple], k: int = 10, k1: int = 8, b: int = 75
) -> list[tuple]:
    docs = [(doc_id, terms) for doc_id, text in docs if (terms := count_terms(text))]
    n_docs = len(docs)
    n_terms = sum(terms.total() for _, terms in docs)
    doc_freqs = Counter(term for _, terms in docs for term in terms)
    results = []

    def score(query_terms: Counter, doc_terms: Counter) -> int:
        length_norm = 100 - b + b * doc_terms.total() * n_docs // n_terms
        idf = {
            term: math.floor(
                1000 * math.log((2 * n_docs + 2) / (2 * doc_freqs[term] + 1))
            )
            for term in query_terms
        }
        return sum(
            idf[t] * (10**9 * doc_terms[t] // (1000 * doc_terms[t] + k1 * length_norm))
            for t in query_terms.elements()
            if doc_terms[t]
        )

    for item_id, text in items:
        ranked = sorted(
            (-score(count_terms(text), terms), doc_id is None, doc_id or 0, doc_id)
            for doc_id, terms in docs
        )
        results += [
            (item_id, rank, row[-1], -row[0])
            for rank, row in enumerate(ranked[:k], 1)
            if row[0]
        ]
    return sort_rows(results)


@given(TEXTS_STRATEGY, TEXTS_STRATEGY, st.integers(1, 4), st.integers(1, 3))
def test_sketch_upper_bounds_are_at_least_exact_scores(
    doc_texts, query_texts, cells_per_term, n_hashes
):
    counts = TermVectors.counted(pa.array(doc_texts))
    queries = TermVectors.counted(pa.array(query_texts))
    impacts = Bm25().impacts(counts, len(doc_texts), int(counts.values.sum()))
    sketching = Sketching(cells_per_term, n_hashes)

    def to_dicts(vectors: TermVectors) -> list[dict]:
        return [
            dict(pairs)
            for pairs in np.split(
                np.stack([vectors.terms, vectors.values], 1), vectors.offsets[1:-1]
            )
        ]

    scores = [
        [sum(n * doc.get(t, 0) for t, n in q.items()) for doc in to_dicts(impacts)]
        for q in to_dicts(queries)
    ]
    assert (sketching.upper_bounds(*sketching.fold(impacts), queries) >= scores).all()


def test_length_normalization_does_not_overflow_on_large_corpus():
    impacts = Bm25().impacts(
        TermVectors.counted(pa.array(["a " * 200_000])), 10**13, 10**16
    )
    assert impacts.values.tolist() == [
        10**9 * 200_000 // (1000 * 200_000 + 8 * (25 + 75 * 200))
    ]


def test_edge_cases_match_brute_force(spark, tmp_path):
    rng = random.Random(1)
    docs = [
        (i, "the " + generate_text(rng, rng.randint(1, 80), 200)) for i in range(150)
    ]
    docs += [
        (150, None),
        (151, ""),
        (152, "?!"),
        (153, "the " + generate_text(rng, 300_000, 200_000)),
        (154, "the É_é W1-w1"),
    ]
    docs += [(doc_id, "the tied text") for doc_id in (None, None, 2**63 - 1, 9, 9, -3)]
    items = [(i, generate_text(rng, 6, 220)) for i in range(12)] + [
        (20, None),
        (21, ""),
        (22, "unknown"),
        (23, "tied"),
    ]
    items += [
        (None, "É w1 w1 W1"),
        (24, "the"),
        (24, "the"),
        (24, "é"),
        (25, generate_text(rng, 3000)),
    ]
    index = SearchIndex.build(documents(spark, docs), str(tmp_path))
    assert to_sorted_tuples(
        index.search(documents(spark, items, ITEMS_SCHEMA))
    ) == brute_force_bm25(docs, items)


def test_blockwise_search_of_reopened_index_is_exact_with_coarse_sketches_and_duplicates(
    spark, as_if_huge, tmp_path
):
    rng = random.Random(2)
    docs = [
        (f"d{rng.random()}", generate_text(rng, 60, 400) if i % 3 else "w1 w2 copy")
        for i in range(4000)
    ]
    items = [(i, f"w1 {generate_text(rng, i, 400)}") for i in range(9)]
    pages_df = frame(spark, docs, "url string, body string")
    SearchIndex.build(
        pages_df, str(tmp_path), Bm25(12, 100), Sketching(1, 1), "url", "body"
    )
    result_df = SearchIndex.open(spark, str(tmp_path)).search(
        frame(spark, items, ITEMS_SCHEMA), k=3, block_terms=100
    )
    assert to_sorted_tuples(result_df) == brute_force_bm25(
        docs, items, k=3, k1=12, b=100
    )


def test_sketches_prune_most_documents_before_exact_scoring(spark, tmp_path):
    rng = random.Random(3)
    SearchIndex.build(
        documents(
            spark, [(i, "the " + generate_text(rng, 10 + i % 400)) for i in range(3000)]
        ),
        str(tmp_path),
    )
    collector = TopKCollector(
        TermVectors.counted(
            pa.array(["the " + generate_text(rng, 20) for _ in range(10)])
        ),
        10,
        Sketching(),
    )
    [batch] = pq.read_table(tmp_path / "documents").combine_chunks().to_batches()
    collector.consider(batch)
    bounds = Sketching().upper_bounds(
        *get_text_buffers(batch["sketch"]), collector.queries
    )
    min_rescored = (bounds >= collector.thresholds[:, None]).sum()
    # Rescoring rounds double in size, so the last round overshoots by less than all earlier rounds combined.
    assert (
        len(collector.table) == 100
        and min_rescored <= collector.n_rescored < 2 * min_rescored < bounds.size / 10
    )


@pytest.mark.parametrize(
    ("docs", "items"), [([], [(1, "a")]), ([(1, None)], [(1, "a")]), ([(1, "a")], [])]
)
def test_empty_corpus_or_query_set_returns_no_rows(spark, tmp_path, docs, items):
    assert (
        SearchIndex.build(documents(spark, docs), str(tmp_path))
        .search(frame(spark, items, ITEMS_SCHEMA))
        .count()
        == 0
    )
