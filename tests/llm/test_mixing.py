import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit, xxhash64

from tests.helpers import settings, to_sorted_tuples
from tests.llm.corpora import (
    DOCS_WITH_SOURCE_SCHEMA,
    documents,
    sort_rows,
    generate_text,
)
from tuneloom.llm import queries
from tuneloom.llm.mixing import Mixture, mix_sources, plan_mixture
from tuneloom.runtime.session import BROADCAST_ROWS, SLICE_ROWS


def count_words(text: str | None) -> int:
    return len((text or "").encode().split())


def count_words_by_source(rows: list[tuple]) -> Counter:
    word_counts = Counter()
    for _, text, source in rows:
        word_counts[source] += count_words(text)
    return word_counts


def expected_targets(word_counts: Counter) -> dict:
    weights = {
        source: (3, 1, 2)[i % 3]
        for i, source in enumerate(sorted(word_counts, key=lambda s: (s is None, s)))
    }
    targets, budget = {}, 1.5 * word_counts.total()
    while True:
        allocations = {
            source: budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_sources = [
            source
            for source in allocations
            if allocations[source] > 2 * word_counts[source]
        ]
        if not capped_sources:
            return targets | allocations
        for source in capped_sources:
            targets[source], budget = (
                2 * word_counts[source],
                budget - 2 * word_counts[source],
            )
            del weights[source]


def assert_exact_plan(plan: list[tuple], rows: list[tuple]) -> None:
    word_counts = count_words_by_source(rows)
    totals = Counter()
    n_truncated = Counter()
    targets = expected_targets(word_counts)
    assert sort_rows([row[:2] for row in plan]) == sort_rows(
        [(doc_id, count_words(text)) for doc_id, text, _ in rows]
    )
    for _, doc_words, source_words, target, sampled_words, source in plan:
        assert (source_words, target) == (
            word_counts[source],
            pytest.approx(targets[source]),
        )
        assert 0 <= sampled_words <= 2 * doc_words
        totals[source] += sampled_words
        n_truncated[source] += sampled_words not in (0, doc_words, 2 * doc_words)
    assert all(
        abs(totals[source] - targets[source]) <= 0.5 and n_truncated[source] <= 1
        for source in word_counts
    )


def make_edge_case_rows() -> list[tuple]:
    rng = random.Random(1)
    sources = ["hot"] * 6 + ["Z", "a", "", "é", "😀", "￿", None]
    rows = [
        (i, generate_text(rng, rng.randrange(300)), rng.choice(sources))
        for i in range(200)
    ]
    rows += [
        (200, None, "a"),
        (201, "", "silent"),
        (None, "one\xa0word\x0btwo", "Z"),
        (202, generate_text(rng, 50_000), "Z"),
    ]
    return rows + [(203, " same\n\nrow ", "hot")] * 3


def test_each_source_gets_exact_budget_regardless_of_partitioning(spark):
    rows = make_edge_case_rows()
    plan = to_sorted_tuples(
        plan_mixture(documents(spark, rows, DOCS_WITH_SOURCE_SCHEMA))
    )
    assert_exact_plan(plan, rows)
    with settings(spark, {SLICE_ROWS: 7, BROADCAST_ROWS: 1}):
        assert (
            to_sorted_tuples(
                plan_mixture(documents(spark, rows[::-1], DOCS_WITH_SOURCE_SCHEMA))
            )
            == plan
        )
    assert (
        to_sorted_tuples(
            plan_mixture(
                documents(spark, rows, DOCS_WITH_SOURCE_SCHEMA), Mixture(seed=1)
            )
        )
        != plan
    )


def test_mixture_meets_word_targets_with_full_or_truncated_texts(spark):
    rows = make_edge_case_rows()
    docs = documents(spark, rows, DOCS_WITH_SOURCE_SCHEMA)
    originals = {doc_id: text for doc_id, text, _ in rows}
    mixed = mix_sources(docs)
    assert mixed.columns == docs.columns
    mixed_rows = to_sorted_tuples(mixed, "doc_id", "text", "source")
    targets = expected_targets(count_words_by_source(rows))
    assert all(
        text and originals[doc_id].startswith(text) for doc_id, text, _ in mixed_rows
    )
    assert all(
        abs(count_words_by_source(mixed_rows)[source] - target) <= 0.5
        for source, target in targets.items()
    )


def test_explicit_weights_exclude_unlisted_sources(spark):
    docs = documents(
        spark,
        [(1, "a b c d", "x"), (2, "e f g h", "y"), (3, "i j k l", "z")],
        DOCS_WITH_SOURCE_SCHEMA,
    )
    mixed = mix_sources(docs, Mixture({"x": 3, "y": 1}, scale=1, max_epochs=3))
    assert to_sorted_tuples(mixed, "text") == [
        ("a",),
        ("a b c d",),
        ("a b c d",),
        ("e f g",),
    ]


def test_empty_input_returns_no_rows(spark):
    assert mix_sources(documents(spark, [], DOCS_WITH_SOURCE_SCHEMA)).count() == 0


def test_query_meets_every_source_target(spark, sample_dir):
    rows = to_sorted_tuples(
        queries.read_corpus_table(spark, sample_dir, "documents"),
        "doc_id",
        "text",
        "source",
    )
    assert_exact_plan(to_sorted_tuples(queries.source_mixture(spark, sample_dir)), rows)


def test_samples_documents_in_hash_order_until_each_budget_is_exhausted(
    spark, as_if_huge
):
    rng = random.Random(9)
    rows = [
        (
            i,
            generate_text(rng, rng.randrange(30)),
            rng.choice(["a", "b", "b", "b", "c", None]),
        )
        for i in range(200)
    ]
    docs = documents(spark, rows, DOCS_WITH_SOURCE_SCHEMA)
    sort_keys = dict(
        to_sorted_tuples(
            docs.select("doc_id", xxhash64(lit(Mixture().seed), "doc_id", "text"))
        )
    )
    budgets = {
        source: int(target + 0.5)
        for source, target in expected_targets(count_words_by_source(rows)).items()
    }
    sampled_words = Counter()
    for doc_id, text, source in (
        sorted(rows, key=lambda row: sort_keys[row[0]]) * Mixture().max_epochs
    ):
        n_words = min(count_words(text), budgets[source])
        sampled_words[doc_id], budgets[source] = (
            sampled_words[doc_id] + n_words,
            budgets[source] - n_words,
        )
    assert to_sorted_tuples(plan_mixture(docs), "doc_id", "taken") == sorted(
        sampled_words.items()
    )
