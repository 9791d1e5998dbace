import hashlib
import random
import re

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tests.helpers import get_physical_plan, to_sorted_tuples
from tests.llm.corpora import documents, sort_rows, generate_text
from tuneloom.llm.infilling import (
    InfillingSettings,
    fill_in_middle,
    infill_batch,
    restore_text,
)

UNIT_PATTERNS = {
    "word": r"\s*\S+|\s+",
    "line": r"[^\n]*\n|[^\n]+",
    "character": "(?s:.)",
}
ADDED_COLUMNS = ["form", "n_units", "prefix_chars", "middle_chars"]


def compute_random_draws(doc_id: int | None, seed: int) -> list[int]:
    digest = hashlib.sha256(
        f"{seed}:{'' if doc_id is None else doc_id}".encode()
    ).digest()
    return [int.from_bytes(digest[start : start + 4]) for start in range(0, 16, 4)]


def brute_force_infill(
    text: str, draws: list[int], settings: InfillingSettings
) -> tuple:
    units, (p, m, s) = (
        re.findall(UNIT_PATTERNS[settings.unit], text, re.ASCII),
        settings.sentinels,
    )
    if (
        not text
        or p in text
        or m in text
        or s in text
        or draws[2] % 100 >= settings.percent
    ):
        return text, "plain", len(units), None, None
    start, end = sorted(draw % (len(units) + 1) for draw in draws[:2])
    prefix, middle, suffix = map(
        "".join, (units[:start], units[start:end], units[end:])
    )
    if draws[3] % 100 < settings.spm_percent:
        return (
            s + suffix + p + prefix + m + middle,
            "spm",
            len(units),
            len(prefix),
            len(middle),
        )
    return (
        p + prefix + s + suffix + m + middle,
        "psm",
        len(units),
        len(prefix),
        len(middle),
    )


@given(
    st.lists(
        st.text("aP<> \t\n\x0b\x00\x85\xa0ÿ😀", max_size=12), min_size=1, max_size=5
    ),
    st.sampled_from(list(UNIT_PATTERNS)),
    st.integers(0, 1000),
)
def test_infill_batch_matches_per_text_brute_force(texts, unit, seed):
    settings = InfillingSettings(percent=90, spm_percent=50, unit=unit)
    draws = [compute_random_draws(i, seed) for i in range(len(texts))]
    actual = infill_batch(
        pa.array(["before", *texts])[1:], list(map(pa.array, zip(*draws))), settings
    ).to_pylist()
    assert [tuple(row.values()) for row in actual] == [
        brute_force_infill(*case, settings) for case in zip(texts, draws)
    ]


@pytest.mark.parametrize(
    "settings",
    [
        InfillingSettings(),
        InfillingSettings(100, 50, "character", 7, ("[pre]", "[mid]", "[suf]")),
    ],
)
def test_edge_case_rows_match_brute_force_and_round_trip(spark, settings):
    texts = [
        None,
        "",
        " ",
        "one",
        " a\r\nb \n",
        "x <S> y",
        "<P <M> ",
        "S><P",
        "é 😀\xa0\0",
    ]
    texts += [generate_text(random.Random(1), 200_000)]
    rows = [
        (doc_id, text)
        for doc_id in (None, -5, 0, 1, 2, 2, 3, 2**63 - 1)
        for text in texts
    ]
    docs = documents(spark, rows).withColumnRenamed("key", "made")
    actual = fill_in_middle(docs, settings)
    assert actual.columns == docs.columns + ADDED_COLUMNS
    expected = [
        (
            i,
            text or "",
            *brute_force_infill(
                text or "", compute_random_draws(i, settings.seed), settings
            ),
        )
        for i, text in rows
    ]
    restored = restore_text("text", "form", settings)
    assert to_sorted_tuples(
        actual.select("doc_id", restored, "text", *ADDED_COLUMNS)
    ) == sort_rows(expected)
    assert {row[3] for row in expected} >= {"plain", "spm"}


def test_forms_match_configured_proportions_without_a_shuffle(spark):
    docs = spark.range(4000).select(
        col("id").alias("key"), lit("a b c").alias("body"), lit(1).alias("form")
    )
    actual = fill_in_middle(docs, id_column="key", text_column="body")
    assert "Exchange" not in get_physical_plan(actual)
    assert dict(to_sorted_tuples(actual.groupBy("form").count())) == pytest.approx(
        {"plain": 2000, "spm": 1600, "psm": 400}, 0.1
    )


def test_replaces_invalid_utf8_bytes(spark):
    docs = spark.range(1).select(
        col("id").alias("doc_id"), lit(b"a \xff b").cast("string").alias("text")
    )
    assert to_sorted_tuples(
        fill_in_middle(docs, InfillingSettings(100)).select(
            restore_text("text"), "n_units"
        )
    ) == [("a � b", 3)]


@pytest.mark.parametrize(
    "sentinels",
    [("a", "a", "b"), ("<", "<M>", "S"), ("|p|", "|m|", "|s|"), ("", "m", "s")],
)
def test_rejects_ambiguous_sentinels(sentinels):
    with pytest.raises(ValueError, match="cannot overlap"):
        InfillingSettings(sentinels=sentinels)


def test_empty_input_returns_no_rows(spark):
    assert fill_in_middle(documents(spark, [])).count() == 0
