"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    lit,
    regexp_extract_all,
    size,
    transform,
)

#: Word delimiters: space (0x20) and tab through carriage return (0x09-0x0D).
ASCII_WHITESPACE = " \t\n\x0b\x0c\r"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]"


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def words(text: Column | str) -> Column:
    return regexp_extract_all(null_to_empty(text), lit(f"{NON_WHITESPACE_PATTERN}+"), 0)


def count_words(text: Column | str) -> Column:
    """Count whitespace-delimited words. Extracts an empty capture group per word to avoid copying the words."""
    return size(
        regexp_extract_all(
            null_to_empty(text), lit(f"{NON_WHITESPACE_PATTERN}+(){{0}}"), 1
        )
    ).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once per row even if `body` references it for every array element."""
    return transform(array(value), lambda x: body(x))[0]
