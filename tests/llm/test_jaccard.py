import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import frame, to_sorted_tuples
from tests.llm.corpora import documents, apply_random_edits, sort_rows, generate_text
from tuneloom.llm import queries
from tuneloom.llm.jaccard import (
    Similarity,
    drop_near_duplicates,
    links,
    near_duplicate_groups,
    similar_pairs,
)
from tuneloom.llm.jaccard.components import connected_components
from tuneloom.llm.jaccard.links import find_target_blocks
from tuneloom.llm.jaccard.parcels import ShuffleRoute, unpack_pairs
from tuneloom.llm.jaccard.screening import (
    screen_candidate_pairs,
    screen_seats,
    signatures,
)
from tuneloom.llm.jaccard.tiles import build_candidate_matrix
from tuneloom.runtime.scratch import stage


def build_shingles(text: str | None, width: int) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    )


def find_similar_pairs(sets: list[frozenset], percent: int) -> list[tuple[int, int]]:
    pairs = combinations(enumerate(sets), 2)
    return [
        (i, j)
        for (i, a), (j, b) in pairs
        if a & b and 100 * len(a & b) >= percent * len(a | b)
    ]


def brute_force_duplicate_groups(
    rows: list[tuple], similarity: Similarity = Similarity()
) -> list[tuple]:
    sets = [build_shingles(text, similarity.shingle_words) for _, text in rows]
    groups = list(range(len(rows)))
    for i, j in find_similar_pairs(sets, similarity.percent):
        groups = [groups[i] if group == groups[j] else group for group in groups]
    ids_by_group = {
        group: [row[0] for row, row_group in zip(rows, groups) if row_group == group]
        for group in groups
    }
    min_ids = {
        group: min((i for i in members if i is not None), default=None)
        for group, members in ids_by_group.items()
    }
    return sort_rows(
        [
            (row[0], len(shingles), min_ids[group], len(ids_by_group[group]))
            for row, shingles, group in zip(rows, sets, groups)
        ]
    )


def generate_near_duplicates(seed: int) -> list[tuple]:
    """Generate edited copies above and below the threshold, a chain of cumulative edits, and distinct texts sharing a passage."""
    rng = random.Random(seed)
    base = generate_text(rng, 150)
    passage = generate_text(rng, 60)
    texts = [generate_text(rng, 120)]
    for _ in range(25):
        texts.append(apply_random_edits(rng, texts[-1], 2))
    texts += [apply_random_edits(rng, base, rng.randrange(6)) for _ in range(90)]
    texts += [f"{passage} {generate_text(rng, rng.randrange(25))}" for _ in range(50)]
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts))


def test_edge_case_rows_match_brute_force_and_dedup_keeps_one_row_per_group(spark):
    rng = random.Random(3)
    long_text = generate_text(rng, 60_000)
    words = generate_text(rng, 14).split()
    rows = [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, "A b"),
        (5, "a\x0bB "),
        (6, "a b\0"),
        (7, "É"),
        (8, "é"),
    ]
    rows += [
        (9, long_text),
        (10, apply_random_edits(rng, long_text, 200)),
        (11, "z" * 100_000),
        (12, "z" * 99_999 + "y"),
    ]
    # With 10, 8 and 6 shingles, consecutive rows have Jaccard similarities of exactly 80% and 75%.
    rows += [
        (13, " ".join(words)),
        (14, " ".join(words[:12])),
        (15, " ".join(words[:10])),
    ]
    rows += [
        (None, "a b"),
        (None, "alone"),
        (16, "twice"),
        (16, "twice"),
        (16, "other"),
    ]
    docs = documents(spark, rows)
    expected = brute_force_duplicate_groups(rows)
    assert to_sorted_tuples(near_duplicate_groups(docs)) == expected
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert [row[0] for row in to_sorted_tuples(deduplicated, "doc_id")] == [
        None,
        1,
        2,
        3,
        4,
        6,
        7,
        8,
        9,
        11,
        12,
        13,
        15,
        16,
        16,
    ]


def test_groups_that_span_many_blocks_match_brute_force(spark, as_if_huge):
    rows = generate_near_duplicates(4)
    assert to_sorted_tuples(
        near_duplicate_groups(documents(spark, rows), Similarity(block_tokens=700))
    ) == brute_force_duplicate_groups(rows)


def test_templated_pages_are_replicated_to_few_tiles_with_multi_hop_shuffle(
    spark, monkeypatch
):
    rng, n_sent = random.Random(6), {}
    template = generate_text(rng, 200)
    rows = [(i, apply_random_edits(rng, template, 5)) for i in range(600)]

    def screen_and_count(assignments, *args):
        screened = screen_seats(assignments, *args)
        n_sent.update(signatures=assignments.count(), sets=screened.count())
        return screened

    monkeypatch.setattr(links, "screen_seats", screen_and_count)
    assert to_sorted_tuples(
        near_duplicate_groups(documents(spark, rows), Similarity(fan_out=2))
    ) == brute_force_duplicate_groups(rows)
    assert 0 < n_sent["signatures"] < 5 * len(rows)
    assert n_sent["sets"] < n_sent["signatures"] / 2


def build_signature_table(sets: list[np.ndarray], similarity: Similarity) -> pa.Table:
    columns = {
        "row": range(len(sets)),
        "size": [len(tokens) for tokens in sets],
        "tokens": [np.sort(tokens) for tokens in sets],
    }
    return pa.table(signatures(pa.record_batch(columns), similarity))


@pytest.mark.parametrize("percent", [30, 80, 100])
def test_signatures_of_any_width_have_no_false_negatives_and_few_false_positives(
    percent,
):
    rng, similarity, sets = np.random.default_rng(8), Similarity(percent=percent), []
    for size in (1, 5, 36, 140, 1100):
        universe = rng.integers(1 << 56, size=size)
        sets += [
            rng.permutation(universe)[rng.integers(size // 3 + 1) :] for _ in range(30)
        ]
    candidates = np.triu(
        screen_candidate_pairs(build_signature_table(sets, similarity), similarity), 1
    )
    true_pairs = find_similar_pairs(
        [frozenset(tokens.tolist()) for tokens in sets], percent
    )
    assert true_pairs and all(candidates[pair] for pair in true_pairs)
    assert candidates.sum() < 1.25 * len(true_pairs)


def test_each_additional_token_order_prunes_more_signature_pairs():
    rng, counts = np.random.default_rng(9), []
    universe = rng.integers(1 << 50, size=300)
    sets = [rng.choice(universe, 20, replace=False) for _ in range(100)]
    for similarity in (Similarity(n_orders=n) for n in (1, 2, 3)):
        zero_parity_table = (
            build_signature_table(sets, similarity)
            .drop_columns("parity")
            .append_column("parity", [[bytes(8)] * 100])
        )
        counts.append(screen_candidate_pairs(zero_parity_table, similarity).sum())
    assert counts[0] > counts[1] > counts[2]


@pytest.mark.parametrize("n_buckets", [7, 64, 200])
def test_shuffle_batches_stay_large_regardless_of_bucket_count(n_buckets):
    rng = np.random.default_rng(0)
    route = ShuffleRoute(lambda rows, tokens: tokens % n_buckets, n_buckets, fan_out=8)
    pairs_by_bucket = {
        sender: (np.full(800, sender), rng.integers(0, 1 << 56, 800))
        for sender in range(n_buckets)
    }
    sent = sorted(pair for pairs in pairs_by_bucket.values() for pair in zip(*pairs))
    for hop in range(len(route.strides)):
        received = defaultdict(list)
        for sender, pairs in pairs_by_bucket.items():
            for batch in route.send(*pairs, sender, hop).to_pylist():
                received[batch["bucket"]].append(batch)
        assert len(sent) / sum(map(len, received.values())) >= 800 / 8 / 2
        pairs_by_bucket = {
            bucket: unpack_pairs(pa.Table.from_pylist(batches))
            for bucket, batches in received.items()
        }
        assert max(len(rows) for rows, _ in pairs_by_bucket.values()) < 2 * 800
    assert all(
        (tokens % n_buckets == bucket).all()
        for bucket, (_, tokens) in pairs_by_bucket.items()
    )
    assert (
        sorted(pair for pairs in pairs_by_bucket.values() for pair in zip(*pairs))
        == sent
    )


@pytest.mark.parametrize(
    "similarity", [Similarity(block_tokens=900), Similarity(2, 55, 2, 40)]
)
def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark, similarity):
    rng = random.Random(5)
    rows = (
        generate_near_duplicates(5)
        if similarity.percent == 80
        else [(i, generate_text(rng, rng.randint(1, 14), 4)) for i in range(150)]
    )
    sets = [build_shingles(text, similarity.shingle_words) for _, text in rows]
    pairs, members = similar_pairs(documents(spark, rows), similarity)
    class_by_doc = dict(to_sorted_tuples(members))
    expected = {
        (
            *sorted([class_by_doc[rows[i][0]], class_by_doc[rows[j][0]]]),
            len(sets[i] & sets[j]) / len(sets[i] | sets[j]),
        )
        for i, j in find_similar_pairs(sets, similarity.percent)
        if sets[i] != sets[j]
    }
    assert to_sorted_tuples(pairs) == sorted(expected)
    assert sorted(Counter(class_by_doc.values()).values()) == sorted(
        Counter(sets).values()
    )


def test_salted_join_splits_frequent_token_without_losing_matches(spark, as_if_huge):
    postings = [(9, 700, row, 50, 60, row >= 3, row // 10) for row in range(700)]
    schema = "token long, n_holders long, row long, size long, max_partner long, in_core boolean, block long"
    matches = to_sorted_tuples(
        find_target_blocks(frame(spark, postings, schema), stage),
        "row",
        "to_core",
        "target",
        "salt",
    )
    non_core_targets = [(row, False, 0) for row in range(700)]
    core_targets = [(row, True, block) for row in range(3) for block in range(70)]
    assert [match[:3] for match in matches] == sorted(non_core_targets + core_targets)
    assert (
        max(Counter((to_core, salt) for _, to_core, _, salt in matches).values()) < 25
    )


def test_each_additional_token_order_prunes_more_candidates():
    rng = np.random.default_rng(6)
    universe = rng.integers(1 << 50, size=300)
    tokens = np.concatenate(
        [np.sort(rng.choice(universe, 20, replace=False)) for _ in range(100)]
    )
    sizes = np.full(100, 20)
    counts = [
        build_candidate_matrix(tokens, sizes, sizes, Similarity(n_orders=n)).sum()
        for n in (1, 2, 3)
    ]
    assert counts[0] > counts[1] > counts[2]


def test_long_path_is_one_connected_component(spark):
    nodes = random.Random(7).sample(range(1000), 40)
    roots = connected_components(
        frame(spark, zip(nodes, nodes[1:]), "row long, other long"), stage
    )
    assert to_sorted_tuples(roots) == [(node, min(nodes)) for node in sorted(nodes)[1:]]


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(documents(spark, [])).count() == 0


def test_query_matches_brute_force(spark, sample_dir):
    rows = to_sorted_tuples(
        queries.read_corpus_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    assert to_sorted_tuples(
        queries.near_duplicates(spark, sample_dir)
    ) == brute_force_duplicate_groups(rows)
