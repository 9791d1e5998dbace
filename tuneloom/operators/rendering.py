"""Rendering pairs, requests and conversations with a chat template."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_and,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    length,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from tuneloom.defaults import SYSTEM_PROMPT
from tuneloom.functions.chat import DEFAULT_TEMPLATE, ChatTemplate, build_qa_messages
from tuneloom.functions.numbers import integer_divide
from tuneloom.operators.ordering import SLICE_COLUMN, Ordering, rows_before
from tuneloom.validation import require_positive

TURNS_PER_PART = 100

_TURN_ORDER = ["turn", "role", "text"]
_TURN_BYTES = 1024


def render_pairs(
    pairs: DataFrame,
    system_prompt: str = SYSTEM_PROMPT,
    template: ChatTemplate = DEFAULT_TEMPLATE,
) -> DataFrame:
    """Add `messages`, the training `text`, and `answer_start`, the offset of the answer in that text.

    `messages` and `text` are null if the question or the answer is null.
    """
    with_prompt = pairs.withColumn(
        "_prompt", template.prompt(lit(system_prompt), "question")
    )
    return with_prompt.withColumns(
        {
            "messages": build_qa_messages("question", "answer", system_prompt),
            "text": concat("_prompt", template.body("answer")),
            "answer_start": length("_prompt"),
        }
    ).drop("_prompt")


def render_requests(
    requests: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Add each request's `prompt`. A null instruction is treated as empty; a null input gives a null prompt."""
    return requests.withColumn(
        "prompt", template.prompt(coalesce("instruction", lit("")), "user_input")
    )


def render_turns(
    turns: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Return `n_messages` and the `rendered` text per `conv_id`. The text is null if any turn has a null field.

    A very long conversation is sorted and rendered in slices across many tasks. Only the rendered slices are
    merged, because the result is a single value; Spark limits that to 2 GB. `render_parts` has no such limit.
    """
    ordering = Ordering.of(turns, ["conv_id"], _TURN_ORDER, _TURN_BYTES)
    rendered_turns = transform(
        collect_sorted_turns(), lambda row: template.turn(row["role"], row["content"])
    )
    parts = (
        ordering.sliced(turns)
        .groupBy("conv_id", SLICE_COLUMN)
        .agg(
            count("*").alias("n_messages"),
            when(bool_and(is_complete_turn()), array_join(rendered_turns, "")).alias(
                "text"
            ),
        )
    )
    if ordering.cuts:
        full_text = array_join(
            sort_array(collect_list(struct(SLICE_COLUMN, "text")))["text"], ""
        )
        parts = parts.groupBy("conv_id").agg(
            F.sum("n_messages").alias("n_messages"),
            when(count("text") == count("*"), full_text).alias("text"),
        )
    return parts.select(
        "conv_id", "n_messages", concat(lit(template.begin), "text").alias("rendered")
    )


def render_parts(
    turns: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    part_turns: int = TURNS_PER_PART,
) -> DataFrame:
    """Render conversations of any length as numbered parts whose `rendered` texts concatenate to the full text.

    A part's text is null if any of its turns has a null field.
    """
    rendered_turns = transform(
        "messages", lambda row: template.turn(row["role"], row["content"])
    )
    text = concat(
        when(col("part_no") == 0, template.begin).otherwise(""),
        array_join(rendered_turns, ""),
    )
    parts = split_into_parts(turns, part_turns)
    return parts.select(
        "conv_id",
        "part_no",
        "n_messages",
        when(col("is_whole"), text).alias("rendered"),
    )


def split_into_parts(turns: DataFrame, part_turns: int = TURNS_PER_PART) -> DataFrame:
    """Collect up to `part_turns` `messages` per `conv_id` and `part_no`, with `n_messages` and `is_whole` (no nulls)."""
    require_positive(part_turns=part_turns)
    ranked = Ordering.of(turns, ["conv_id"], _TURN_ORDER, _TURN_BYTES).measure(
        turns, _position=rows_before()
    )
    return ranked.groupBy(
        "conv_id", integer_divide("_position", part_turns).alias("part_no")
    ).agg(
        collect_sorted_turns().alias("messages"),
        count("*").alias("n_messages"),
        bool_and(is_complete_turn()).alias("is_whole"),
    )


def collect_sorted_turns() -> Column:
    """Aggregate a bounded group of turns into a sorted array of `turn`, `role` and `content` structs."""
    return sort_array(
        collect_list(struct("turn", "role", col("text").alias("content")))
    )


def is_complete_turn() -> Column:
    return col("turn").isNotNull() & col("role").isNotNull() & col("text").isNotNull()
