"""Expressions for building and rendering chat messages and extracting replies from decoded text."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    concat,
    forall,
    length,
    lit,
    octet_length,
    replace,
    size,
    split_part,
    struct,
    substring_index,
    transform,
    when,
)

from tuneloom.defaults import REPLY_MARKER, SYSTEM_PROMPT
from tuneloom.functions.columns import ColumnOrName, column
from tuneloom.functions.numbers import integer_divide
from tuneloom.functions.text import trim

MESSAGES_TYPE = "array<struct<role:string,content:string>>"


@dataclass(frozen=True)
class ChatTemplate:
    """Markers that delimit messages in a model's input. Defaults to the Llama 3 format.

    `system_preamble` is prepended to the content of system messages, as some model versions expect.
    """

    begin: str = "<|begin_of_text|>"
    header_open: str = "<|start_header_id|>"
    header_close: str = "<|end_header_id|>\n\n"
    end_of_turn: str = "<|eot_id|>"
    system_preamble: str = ""

    def markers(self) -> list[str]:
        """Return the markers stripped of surrounding whitespace, for use as special tokens."""
        parts = self.begin, self.header_open, self.header_close, self.end_of_turn
        return [part.strip() for part in parts if part.strip()]

    def header(self, role: str) -> str:
        return self.header_open + role + self.header_close

    def turn(self, role: Column, content: Column) -> Column:
        """Render one message as its header, trimmed content and end-of-turn marker."""
        preamble = when(role == "system", self.system_preamble).otherwise("")
        return concat(
            lit(self.header_open),
            role,
            lit(self.header_close),
            preamble,
            self.body(content),
        )

    def body(self, content: ColumnOrName) -> Column:
        """Render the trimmed content followed by the end-of-turn marker."""
        return concat(trim(content), lit(self.end_of_turn))

    def prompt(self, instruction: ColumnOrName, question: ColumnOrName) -> Column:
        """Render a generation prompt: system and user messages followed by an assistant header."""
        return concat(
            lit(self.begin + self.header("system") + self.system_preamble),
            self.body(instruction),
            lit(self.header("user")),
            self.body(question),
            lit(self.header("assistant")),
        )

    def render(self, messages: ColumnOrName) -> Column:
        """Render a message array. Return null if any role or content is null, to avoid silently dropping a message."""
        messages = column(messages)
        is_complete = forall(
            messages, lambda m: m["role"].isNotNull() & m["content"].isNotNull()
        )
        turns = transform(messages, lambda m: self.turn(m["role"], m["content"]))
        return when(is_complete, concat(lit(self.begin), array_join(turns, "")))

    def response_edges(self, messages: ColumnOrName) -> Column:
        """Return alternating start and end offsets of the response spans in the rendered text.

        A response starts after an assistant header and ends at the next user header. Offsets are
        computed from the message array, so markers inside message content do not affect the spans.
        """

        def accumulate_boundaries(acc: Column, message: Column) -> Column:
            offset = acc["at"]
            boundaries = acc["edges"]
            role = message["role"]
            in_response = size(boundaries) % 2 == 1
            with_start = concat(
                boundaries, array(offset + len(self.header("assistant")))
            )
            with_end = concat(boundaries, array(offset))
            return struct(
                (offset + length(self.turn(role, message["content"]))).alias("at"),
                when(~in_response & (role == "assistant"), with_start)
                .when(in_response & (role == "user"), with_end)
                .otherwise(boundaries)
                .alias("edges"),
            )

        initial = struct(
            lit(len(self.begin)).alias("at"), array().cast("array<int>").alias("edges")
        )
        return aggregate(column(messages), initial, accumulate_boundaries)["edges"]


DEFAULT_TEMPLATE = ChatTemplate()


def build_qa_messages(
    question: ColumnOrName, answer: ColumnOrName, system_prompt: str = SYSTEM_PROMPT
) -> Column:
    """Build the system, user and assistant messages for a Q&A pair, or null if the question or answer is null."""
    question = column(question)
    answer = column(answer)
    contents = {"system": lit(system_prompt), "user": question, "assistant": answer}
    messages = [
        struct(lit(role).alias("role"), text.alias("content"))
        for role, text in contents.items()
    ]
    return when(question.isNotNull() & answer.isNotNull(), array(*messages))


def marker_count(text: ColumnOrName, marker: str = REPLY_MARKER) -> Column:
    """Count occurrences of the marker, including matches inside longer words."""
    text = column(text)
    removed_bytes = octet_length(text) - octet_length(replace(text, lit(marker)))
    return integer_divide(removed_bytes, len(marker.encode())).cast("int")


def last_reply(text: ColumnOrName, marker: str = REPLY_MARKER) -> Column:
    """Extract and trim the text after the last marker, or the entire text if the marker is absent."""
    return trim(substring_index(column(text), marker, -1))


def first_reply(text: ColumnOrName, marker: str = REPLY_MARKER) -> Column:
    """Extract the untrimmed text between the first marker and the next one or the end; null if there is no marker."""
    text = column(text)
    return when(text.contains(marker), split_part(text, lit(marker), lit(2)))
