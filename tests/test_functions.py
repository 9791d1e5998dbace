"""Tests comparing column expressions with Python's string operations. Chat turns are synthetic."""

import re
import sys

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.helpers import frame, to_sorted_tuples
from tuneloom.functions import text
from tuneloom.functions.chat import (
    MESSAGES_TYPE,
    ChatTemplate,
    first_reply,
    last_reply,
    marker_count,
)
from tuneloom.functions.periods import format_period
from tuneloom.operators.rendering import render_pairs

NON_WHITESPACE_CHARS = (
    "\N{ZERO WIDTH SPACE}\N{ZERO WIDTH NO-BREAK SPACE}\N{MONGOLIAN VOWEL SEPARATOR}\0"
)
EDGE_CASE_TEXT_STRATEGY = st.lists(
    st.sampled_from([*text.WHITESPACE, *NON_WHITESPACE_CHARS, *"<<<>>>\n\n\naế😀$\\"]),
    max_size=14,
).map("".join)
BRACKET_TEMPLATE = ChatTemplate(
    begin="^",
    header_open="[",
    header_close="]",
    end_of_turn=";",
    system_preamble="today: ",
)


def evaluate(spark, values, data_type, *expressions):
    result_df = frame(spark, enumerate(values), f"id int, value {data_type}").select(
        "id", *expressions
    )
    return [row[1:] for row in to_sorted_tuples(result_df)]


def test_whitespace_matches_python_isspace():
    assert text.WHITESPACE == "".join(
        filter(str.isspace, map(chr, range(sys.maxunicode + 1)))
    )


def test_word_count_splits_on_whitespace_only(spark):
    characters = [chr(code) for code in range(0x3100)]
    counts = evaluate(
        spark,
        [f"a{character}b" for character in characters],
        "string",
        text.word_count("value"),
    )
    assert (
        "".join(
            character for character, count in zip(characters, counts) if count == (2,)
        )
        == text.WHITESPACE
    )


@settings(max_examples=5)
@given(st.lists(EDGE_CASE_TEXT_STRATEGY, min_size=100, max_size=200))
def test_text_functions_match_python(spark, texts):
    python_equivalents = {
        text.trim: str.strip,
        text.strip_tags: lambda value: re.sub("<[^>\n]*>", "", value),
        text.newlines_to_space: lambda value: " ".join(value.split("\n")).strip(),
        text.remove_newlines: lambda value: "".join(value.split("\n")).strip(),
        text.word_count: lambda value: len(value.split()),
    }
    actual = evaluate(
        spark,
        [*texts, None],
        "string",
        *[function("value") for function in python_equivalents],
    )
    assert actual[:-1] == [
        tuple(function(value) for function in python_equivalents.values())
        for value in texts
    ]
    assert set(actual[-1]) == {None}


def test_strip_tags_preserves_long_line_of_unclosed_tags(spark):
    line = "<" * 500_000
    assert evaluate(spark, [line + "\n<b>"], "string", text.strip_tags("value")) == [
        (line + "\n",)
    ]


@pytest.mark.parametrize(
    ("frequency", "expected"),
    [
        (
            "month",
            {
                648: "2024-01",
                -1: "1969-12",
                -23628: "0001-01",
                -23629: None,
                96360: None,
                2**63 - 1: None,
            },
        ),
        ("quarter", {216: "2024Q1", -1: "1969Q4", None: None}),
        ("year", {54: "2024", 8029: "9999", 8030: None}),
    ],
)
def test_format_period_converts_ordinals_to_strings(spark, frequency, expected):
    actual = evaluate(spark, expected, "bigint", format_period("value", frequency))
    assert [label for (label,) in actual] == list(expected.values())


def test_replies_are_split_on_marker_substring(spark):
    texts = ["u assistant a assistant b", " none ", "assistants", "", None]
    assert evaluate(
        spark,
        texts,
        "string",
        marker_count("value"),
        last_reply("value"),
        first_reply("value"),
    ) == [
        (2, "b", " a "),
        (0, "none", None),
        (1, "s", "s"),
        (0, "", None),
        (None, None, None),
    ]


def test_reply_marker_is_not_treated_as_regex(spark):
    expressions = [
        function("value", "é.*") for function in (marker_count, last_reply, first_reply)
    ]
    assert evaluate(spark, ["éa é.* b é.* c"], "string", *expressions) == [
        (2, "c", " b ")
    ]


def test_prompt_markers_and_preamble_are_configurable(spark):
    pairs_df = frame(spark, [(" q ", "a\n")], "question string, answer string")
    rendered = (
        render_pairs(pairs_df, " be kind ", BRACKET_TEMPLATE)
        .withColumn("again", BRACKET_TEMPLATE.render("messages"))
        .first()
    )
    assert (
        rendered.text
        == rendered.again
        == "^[system]today: be kind;[user]q;[assistant]a;"
    )
    assert rendered.text[rendered.answer_start :] == "a;"


def test_render_returns_null_if_any_role_or_content_is_null(spark):
    chats = [[("user", "q"), ("assistant", None)], [(None, "q")], [], None]
    assert evaluate(spark, chats, MESSAGES_TYPE, BRACKET_TEMPLATE.render("value")) == [
        (None,),
        (None,),
        ("^",),
        (None,),
    ]


def test_response_span_ends_at_next_user_header(spark):
    roles = ["system", "user", "assistant", "tool", "user", "assistant"]
    chat = list(zip(roles, ["s", "[assistant]", "a", "t", "u", "b"]))
    expressions = BRACKET_TEMPLATE.render(
        col("value")
    ), BRACKET_TEMPLATE.response_edges("value")
    [(rendered, (start, end, last_start))] = evaluate(
        spark, [chat], MESSAGES_TYPE, *expressions
    )
    assert (rendered[start:end], rendered[last_start:]) == ("a;[tool]t;", "b;")
