"""All keys, tokens and passwords in this file are synthetic test data."""

import base64
import hashlib
import http.server
import math
import random
import re
import sqlite3
import ssl
import string

import pandas
import pytest

from tests.helpers import frame, to_sorted_tuples
from tests.llm.corpora import DOCS_SCHEMA, documents
from tuneloom.llm import queries
from tuneloom.llm.secrets import RandomnessModel, labelled_samples
from tuneloom.llm.secrets.markov import ALPHABET

FAKE_SECRET_KEY = "q7Xv2LmZ9pKd4RtWb8NcJ3hY"


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return RandomnessModel.train(
        labelled_samples(queries.read_corpus_table(spark, sample_dir, "documents"))
    )


def find_pattern_spans(text: str | None) -> list[tuple]:
    text = text or ""
    assignment_regex = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *match.span())
        for match in re.finditer(assignment_regex, text)
        if len(match[2]) >= 8
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 16
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 32
    ]
    return sorted(spans, key=lambda span: span[1])


def test_model_distinguishes_held_out_keys_from_real_identifiers(model):
    rng = random.Random(1)
    encoders = [
        base64.b64encode,
        base64.urlsafe_b64encode,
        base64.b32encode,
        base64.b16encode,
    ]
    keys = [
        encode(rng.randbytes(rng.choice([15, 30]))).decode()
        for encode in encoders
        for _ in range(250)
    ]
    namespaces = [
        pandas.DataFrame,
        pandas.errors,
        pandas.api.types,
        http.server.BaseHTTPRequestHandler,
        ssl,
        sqlite3,
    ]
    identifiers = [
        name for namespace in namespaces for name in dir(namespace) if len(name) >= 16
    ]
    assert len(identifiers) > 300
    assert (model.scores(keys) >= 8).mean() >= 0.98
    assert (model.scores(identifiers) >= 8).mean() <= 0.01


def test_scores_match_log_likelihood_ratios_with_backoff_smoothing(spark):
    samples = [
        ("x9Q", True),
        ("Q9x9", True),
        ("get_id", False),
        ("get", False),
        (None, True),
        ("skipped", None),
    ]

    def compute_likelihood(text: str, is_random: bool) -> float:
        trigrams = [
            f"^^{sample}"[i : i + 3]
            for sample, label in samples
            if sample and label is is_random
            for i in range(len(sample))
        ]
        likelihood = 1.0
        for i in range(len(text)):
            prob = 1 / (len(ALPHABET) + 1)
            for ngram in (f"^^{text}"[start : i + 3] for start in (i + 2, i + 1, i)):
                n_contexts = sum(
                    trigram[:2].endswith(ngram[:-1]) for trigram in trigrams
                )
                prob = (
                    sum(trigram.endswith(ngram) for trigram in trigrams) + 2 * prob
                ) / (n_contexts + 2)
            likelihood *= prob
        return likelihood

    texts = ["get_x", "9x9Q", "z", ""]
    model = RandomnessModel.train(
        frame(spark, samples, "text string, is_random boolean"), smoothing=2
    )
    expected = [
        math.log(compute_likelihood(text, True) / compute_likelihood(text, False))
        for text in texts
    ]
    assert model.scores(texts) == pytest.approx(expected, abs=1e-5)


def test_labelled_samples_are_independent_of_imported_modules(spark, monkeypatch):
    docs_df = frame(spark, [(1, "some plain words")], DOCS_SCHEMA)
    expected = to_sorted_tuples(labelled_samples(docs_df, n_samples=200))
    monkeypatch.setattr("pyarrow.freshly_imported_submodule", None, raising=False)
    assert to_sorted_tuples(labelled_samples(docs_df, n_samples=200)) == expected


def test_detects_key_in_path_and_ignores_placeholders(model):
    path = "com/services/incoming-webhooks/production/notifications/"
    key_score, *other_scores = model.scores(
        [path + FAKE_SECRET_KEY, path + "x" * 24, "XXXX-XXXX-XXXX-XXXX", ""]
    )
    assert key_score >= 8 > max(other_scores)
