import hashlib
import random
import re
import string
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.helpers import get_physical_plan, to_sorted_tuples
from tests.llm.corpora import documents, apply_random_edits, sort_rows, generate_text
from tuneloom.llm import queries
from tuneloom.llm.repeats import drop_repeats, remove_repeats
from tuneloom.llm.repeats.difference_cover import suffix_array


def brute_force_repeats(rows: list[tuple], length: int) -> list[tuple]:
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        data[i : i + length] for data in texts for i in range(len(data) - length + 1)
    )
    results = []
    for (doc_id, _), data in zip(rows, texts):
        repeat_mask = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if counts[data[i : i + length]] > 1:
                repeat_mask[i : i + length] = b"\1" * length
        kept_bytes = bytes(
            byte for byte, is_repeated in zip(data, repeat_mask) if not is_repeated
        )
        results.append(
            (
                doc_id,
                len(data),
                [match.span() for match in re.finditer(b"\1+", repeat_mask)],
                kept_bytes,
            )
        )
    return sort_rows(results)


def word_spans(rows: list[tuple], length: int) -> list[tuple]:
    words_per_doc = [(text or "").encode().lower().split() for _, text in rows]
    ngrams_per_doc = [
        [tuple(words[i : i + length]) for i in range(len(words) - length + 1)]
        for words in words_per_doc
    ]
    counts = Counter(ngram for ngrams in ngrams_per_doc for ngram in ngrams)
    results = []
    for (doc_id, _), ngrams in zip(rows, ngrams_per_doc):
        repeat_mask = bytearray(len(ngrams) + length)
        for i in (i for i, ngram in enumerate(ngrams) if counts[ngram] > 1):
            repeat_mask[i : i + length] = b"\1" * length
        results.append(
            (doc_id, [match.span() for match in re.finditer(b"\1+", repeat_mask)])
        )
    return sort_rows(results)


@given(
    st.lists(st.integers(1, 3), max_size=200),
    st.integers(1, 250),
    st.sampled_from([1, 1 << 28]),
)
def test_suffix_array_is_sorted_to_requested_depth(symbols, depth, scale):
    order = suffix_array(np.array(symbols, np.int64) * scale, depth).tolist()
    assert sorted(order) == list(range(len(symbols)))
    prefixes = [symbols[start : start + depth] for start in order]
    assert prefixes == sorted(prefixes)


@pytest.mark.parametrize("depth", [2, 4, 10, 28, 100])
def test_suffix_array_handles_ties_in_periodic_text(depth):
    rng = random.Random(depth)
    symbols = [
        s
        for _ in range(30)
        for s in [rng.randint(1, 2) for _ in range(rng.randint(1, 5))]
        * rng.randint(1, 60)
    ]
    prefixes = [
        symbols[start : start + depth]
        for start in suffix_array(np.array(symbols), depth)
    ]
    assert prefixes == sorted(
        symbols[start : start + depth] for start in range(len(symbols))
    )


def test_edge_cases_match_brute_force(spark):
    rng = random.Random(1)
    base_text = generate_text(rng, 300)
    long_text = generate_text(rng, 40_000)
    rows = [(i, apply_random_edits(rng, base_text, i)) for i in range(8)]
    rows += [
        (10, None),
        (11, ""),
        (12, "a" * 400),
        (13, "b" * 401),
        (14, "c" * 399),
        (15, "c" * 399),
    ]
    rows += [
        (16, long_text),
        (17, "<" + long_text[65_300:65_700] + ">"),
        (18, "<" + long_text[131_000:131_399] + ">"),
    ]
    rows += [
        (None, "é" + "ü" * 150 + base_text[:150]),
        (None, "ũ" + "ü" * 150 + base_text[:150]),
        (19, "xyz" * 50_000),
    ]
    rows += [(20, generate_text(rng, 90))] * 2 + [(20, generate_text(rng, 90))]
    result_df = remove_repeats(documents(spark, rows))
    assert to_sorted_tuples(
        result_df, "doc_id", "n_bytes", "spans", "kept"
    ) == brute_force_repeats(rows, 400)
    assert to_sorted_tuples(result_df.filter("doc_id IS NULL"), "text") == [
        ("�",),
        ("�",),
    ]


def test_skewed_passage_is_repartitioned_and_matches_brute_force(spark, as_if_huge):
    rng = random.Random(2)
    passage = generate_text(rng, 14)
    rows = [
        (
            i,
            f"{generate_text(rng, 20, 3)} {passage[i % 9 :]} {generate_text(rng, 20, 3)}",
        )
        for i in range(120)
    ]
    result_df = remove_repeats(
        documents(spark, rows), min_bytes=60, max_anchor_bytes=300
    )
    assert to_sorted_tuples(
        result_df, "doc_id", "n_bytes", "spans", "kept"
    ) == brute_force_repeats(rows, 60)


@pytest.mark.parametrize("min_bytes", [1, 24])
def test_intra_document_repeats_match_brute_force(spark, min_bytes):
    rng = random.Random(min_bytes)
    patterns = [
        "".join(rng.choices(string.ascii_letters, k=rng.randint(2, 30)))
        for _ in range(400)
    ]
    rows = [
        (i, generate_text(rng, i % 3) + (pattern * 30)[: rng.randint(20, 60)])
        for i, pattern in enumerate(patterns)
    ]
    result_df = remove_repeats(documents(spark, rows), min_bytes)
    assert to_sorted_tuples(
        result_df, "doc_id", "n_bytes", "spans", "kept"
    ) == brute_force_repeats(rows, min_bytes)


def test_partially_quoted_exact_duplicates_are_fully_removed(spark):
    rng = random.Random(4)
    texts = [rng.randbytes(30).hex() for _ in range(60)]
    rows = list(enumerate([*texts, *texts, *[f"<{text[5:-5]}>" for text in texts]]))
    result_df = remove_repeats(documents(spark, rows), min_bytes=48)
    assert to_sorted_tuples(
        result_df, "doc_id", "n_bytes", "spans", "kept"
    ) == brute_force_repeats(rows, 48)


def test_large_text_with_many_spans_runs_in_linear_time(spark):
    rng = random.Random(3)
    blocks = [rng.randbytes(200).hex() for _ in range(20_000)]
    result_df = remove_repeats(
        documents(spark, [(1, "<".join(blocks)), (2, ">".join(blocks))])
    )
    assert to_sorted_tuples(result_df, "doc_id", "text") == [
        (1, "<" * 19_999),
        (2, ">" * 19_999),
    ]


def test_reports_word_spans_for_short_or_rewrapped_passages_without_removing_bytes(
    spark, as_if_huge
):
    rng = random.Random(5)
    short_words = generate_text(rng, 51, 10)
    wrapped = generate_text(rng, 150)
    below_min_words = generate_text(rng, 50)
    passages = [
        short_words,
        short_words.upper(),
        wrapped,
        wrapped.replace(" ", "\r\n"),
        below_min_words,
        below_min_words,
        "a " * 52,
        "b " * 51,
    ]
    passages += [
        f"{generate_text(rng, 9)} {short_words} {generate_text(rng, 9)}"
        for _ in range(300)
    ]
    rows = [(i, f"<{i} {passage} {i}>") for i, passage in enumerate(passages)] + [
        (None, None),
        (-1, ""),
        (-1, " "),
    ]
    result_df = remove_repeats(documents(spark, rows), min_words=51)
    assert to_sorted_tuples(result_df, "doc_id", "word_spans", "spans") == [
        (*row, []) for row in word_spans(rows, 51)
    ]


def test_drop_repeats_preserves_columns_and_does_not_shuffle_unchanged_texts(
    spark, as_if_huge
):
    docs_df = documents(
        spark, [(1, "<shared passage"), (2, "shared passage>"), (3, "alone"), (4, None)]
    )
    result_df = drop_repeats(docs_df, min_bytes=14)
    assert (
        result_df.columns == docs_df.columns
        and "LeftAnti" in get_physical_plan(result_df)
        and "ShuffledHashJoin" not in get_physical_plan(result_df)
    )
    assert to_sorted_tuples(result_df, "doc_id", "text") == [
        (1, "<"),
        (2, ">"),
        (3, "alone"),
        (4, None),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, []), min_words=51).count() == 0


def test_repeated_passages_query_matches_brute_force(spark, sample_dir):
    rows = to_sorted_tuples(
        queries.read_corpus_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    actual = to_sorted_tuples(queries.repeated_passages(spark, sample_dir))
    assert [row[:5] for row in actual] == [
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, kept_bytes in brute_force_repeats(rows, 400)
    ]
    assert [row[5] for row in actual] == [
        sum(end - start for start, end in spans) for _, spans in word_spans(rows, 51)
    ]
    assert all(
        has_repeats == (n_removed + n_words > 0)
        for _, _, n_removed, _, _, n_words, has_repeats in actual
    )
