"""Tests for the quality classifier. The clean and deliberately corrupted texts in this file are synthetic."""

import math
import random
import re
import string
import zlib
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.helpers import frame, get_physical_plan, to_sorted_tuples, write_file
from tests.llm.corpora import DOCS_SCHEMA, documents, generate_text
from tuneloom.llm import queries
from tuneloom.llm.classifier import (
    Classifier,
    NGrams,
    Training,
    drop_low_scores,
    score_documents,
    train_classifier,
    with_labels,
)
from tuneloom.llm.classifier.solvers import fit_hinge, fit_sigmoid, sigmoid
from tuneloom.llm.classifier.training import compute_log_count_ratios

LABELLED_SCHEMA = "text string, label int"
SMALL_TRAINING_SETTINGS = Training(NGrams(bits=16))


def examples(seed: int, n: int) -> list[tuple[str, int]]:
    """Generate labelled examples: 1 for prose, 0 for uppercase, symbol-heavy or menu-like text."""
    rng = random.Random(seed)
    corruptions = [str.upper, lambda text: text.replace(" ", "$$ "), " | ".join]
    texts = [generate_text(rng, rng.randint(5, 60), 300) for _ in range(n)]
    return [
        (rng.choice(corruptions)(text), 0) if rng.random() < 0.3 else (text, 1)
        for text in texts
    ]


def dense(texts: list[str | None], ngrams: NGrams) -> np.ndarray:
    matrix = np.zeros((len(texts), ngrams.n_features))
    for row, text in zip(matrix, texts):
        row[ngrams.indicators(pa.array([text], pa.string())).features] = 1
    return matrix


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-300)


@pytest.fixture(scope="module")
def model(spark):
    return train_classifier(
        documents(spark, examples(1, 400), LABELLED_SCHEMA), SMALL_TRAINING_SETTINGS
    )


@given(st.lists(st.none() | st.text("abB1é .!\n", max_size=14), min_size=1, max_size=4))
def test_each_text_has_one_feature_per_distinct_ngram(texts):
    def count_distinct_ngrams(text: bytes) -> int:
        punct = re.escape(string.punctuation).encode()
        shapes = re.sub(
            rb"[a-z\x80-\xff]", b"a", re.sub(b"[A-Z]", b"A", re.sub(rb"\d", b"0", text))
        ).split()
        token_streams = (
            re.findall(rb"[^\s%s]+" % punct, text.lower()),
            re.findall(b"[%s]+" % punct, text),
            shapes,
        )
        return sum(len({*tokens, *pairwise(tokens)}) for tokens in token_streams)

    indicators = NGrams(bits=24).indicators(pa.array(texts, pa.string()))
    assert np.diff(indicators.offsets).tolist() == [
        count_distinct_ngrams((text or "").encode()) for text in texts
    ]


def test_log_count_ratios_match_smoothed_class_counts(spark):
    rows = examples(2, 60)
    settings = Training(NGrams(bits=12), smoothing=0.5)
    matrix = dense([text for text, _ in rows], settings.ngrams)
    labels = np.array([label for _, label in rows])
    seen = matrix.any(axis=0)
    negative, positive = (
        matrix[labels == label][:, seen].sum(axis=0) + 0.5 for label in (0, 1)
    )
    labelled_df = documents(
        spark,
        [(text, bool(label)) for text, label in rows],
        "text string, label boolean",
    )
    ratios = compute_log_count_ratios(labelled_df, settings)
    assert ratios[seen] == pytest.approx(
        np.log(positive / positive.sum() / (negative / negative.sum())), abs=1e-5
    )
    assert not ratios[~seen].any()


@pytest.mark.parametrize("cost", [0.1, 5.0])
def test_coordinate_descent_matches_projected_gradient_optimum(cost):
    rng = np.random.default_rng(3)
    ngrams = NGrams(bits=8)
    texts, labels = zip(*examples(3, 39), ("", 1))
    scales = rng.normal(size=256).round(1)
    signs = (2 * np.array(labels) - 1) * rng.choice([1, -1], 40, p=[0.9, 0.1])
    signed_features = (
        np.column_stack([normalize_rows(dense(texts, ngrams) * scales), np.ones(40)])
        * signs[:, None]
    )
    kernel = signed_features @ signed_features.T
    multipliers = np.zeros(40)
    for _ in range(50_000):
        multipliers = np.clip(
            multipliers - (kernel @ multipliers - 1) / np.trace(kernel), 0, cost
        )
    weights, bias = fit_hinge(
        ngrams.indicators(pa.array(texts)), scales, signs, cost, 1e-7, 20_000
    )
    assert np.append(weights, bias) == pytest.approx(
        multipliers @ signed_features, abs=1e-4
    )


def test_fit_sigmoid_recovers_true_parameters():
    margins = np.linspace(-2, 2, 41)
    n_rows = np.full(41, 100_000)
    assert fit_sigmoid(
        margins, n_rows * sigmoid(0.7 * margins - 1), n_rows
    ) == pytest.approx((0.7, -1), abs=1e-3)


def test_block_averaged_model_is_accurate_and_independent_of_partitioning(spark):
    rows = examples(4, 600)
    settings = Training(SMALL_TRAINING_SETTINGS.ngrams, block_bytes=30_000)
    first_model = train_classifier(frame(spark, rows, LABELLED_SCHEMA), settings)
    rows_with_duplicates = [*rows[::-1], *[rows[0]] * 300, ("no label", None)]
    second_model = train_classifier(
        documents(spark, rows_with_duplicates, LABELLED_SCHEMA), settings
    )
    assert (
        first_model.weights == second_model.weights
    ).all() and first_model.bias == second_model.bias
    texts, labels = zip(*examples(5, 500))
    assert ((first_model.margins(pa.array(texts)) > 0) == labels).mean() > 0.98


def test_edge_case_scores_match_reference_formula(spark, model):
    texts = [
        None,
        "",
        " \n",
        "!",
        "é😀",
        generate_text(random.Random(6), 300_000),
        *[text for text, _ in examples(6, 6)] * 2,
    ]
    docs = documents(spark, [(None, text) for text in texts]).withColumnRenamed(
        "key", "score"
    )
    scored_df = score_documents(docs, model)
    assert scored_df.columns == docs.columns
    expected = sigmoid(
        normalize_rows(dense(texts, model.ngrams) * model.ratios) @ model.weights
        + model.bias
    )
    actual = to_sorted_tuples(scored_df, "text", "score")
    assert len(actual) == len(texts) and len(set(actual)) == len(set(texts))
    assert dict(actual) == pytest.approx(dict(zip(texts, expected)), abs=1e-5)


def test_saved_model_filters_in_one_pass_without_shuffle(spark, model, tmp_path):
    rows = examples(7, 40)
    filtered_df = drop_low_scores(
        frame(spark, rows, LABELLED_SCHEMA),
        Classifier.load(spark, model.save(spark, str(tmp_path))),
    )
    assert get_physical_plan(filtered_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(filtered_df)
    assert to_sorted_tuples(filtered_df) == sorted(row for row in rows if row[1])


@pytest.mark.parametrize(("label", "side"), [(None, 0), (0, -1), (1, 1)])
def test_margin_sign_follows_training_label_when_classes_are_missing(
    spark, label, side
):
    rows = [(text, label) for text in [None, "", *dict(examples(8, 20))]]
    model = train_classifier(
        documents(spark, rows, LABELLED_SCHEMA), SMALL_TRAINING_SETTINGS
    )
    assert np.sign(model.margins(pa.array(["", rows[5][0]]))).tolist() == [side, side]
    assert score_documents(documents(spark, []), model).count() == 0


def test_labels_join_to_documents_on_doc_id(spark, as_if_huge):
    docs = documents(
        spark, [(1, "a"), (1, "b"), (2, None), (3, "c"), (4, "d"), (None, "e")]
    )
    labels_df = frame(
        spark,
        [(1, 1), (1, 1), (2, 0), (2, 1), (3, None), (None, 1), (9, 1)],
        "doc_id int, good int",
    )
    assert to_sorted_tuples(with_labels(docs, labels_df, "good")) == [
        (None, False),
        (None, True),
        ("a", True),
        ("b", True),
    ]


def test_quality_scores_predicts_held_out_labels_without_leakage(
    spark, sample_dir, tmp_path
):
    labels = {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    }
    results = to_sorted_tuples(queries.quality_scores(spark, sample_dir))
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, held_out, *_ in results
    )
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.3)
        for *_, score, predicted in results
    )
    test_preds = {
        doc_id: predicted
        for doc_id, held_out, _, predicted in results
        if held_out and doc_id in labels
    }
    assert (
        sum(test_preds[doc_id] == labels[doc_id] for doc_id in test_preds)
        >= math.floor(0.9 * len(test_preds))
        > 0
    )

    flipped_labels = [
        (doc_id, label ^ (doc_id in test_preds)) for doc_id, label in labels.items()
    ]
    write_file(tmp_path / "labels.parquet", flipped_labels, "doc_id long, quality int")
    texts = to_sorted_tuples(
        queries.read_corpus_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    write_file(tmp_path / "documents.parquet", texts, DOCS_SCHEMA)
    assert to_sorted_tuples(queries.quality_scores(spark, str(tmp_path))) == results
