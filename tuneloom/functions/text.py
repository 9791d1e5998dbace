"""Text cleaning and word count expressions. Nulls propagate unless noted otherwise."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_size,
    btrim,
    coalesce,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    when,
)

from tuneloom.functions.columns import ColumnOrName, column

# Unicode White_Space plus the separators U+001C to U+001F, matching Python's str.strip.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# Java matches the Unicode property about three times as fast as an explicit list of the same characters.
# Extracting the unused capture group avoids copying each word, which cuts the runtime by another third.
_WORD = r"[^\p{IsWhite_Space}\x1c-\x1f]+(){0}"
# Matches a tag, or an unclosed "<" and the rest of its line. Consuming the latter keeps the scan linear.
_TAG_OR_UNCLOSED = r"<[^>\n]*+>|(<[^>\n]*+)"


def trim(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return btrim(column(text), lit(WHITESPACE))


def strip_tags(text: ColumnOrName) -> Column:
    """Remove each span from "<" to the next ">" on the same line. HTML entities and script bodies are preserved."""
    text = column(text)
    return when(
        text.contains("<"), regexp_replace(text, _TAG_OR_UNCLOSED, "$1")
    ).otherwise(text)


def newlines_to_space(text: ColumnOrName) -> Column:
    """Replace each newline with a space, then trim."""
    return trim(replace(column(text), lit("\n"), lit(" ")))


def remove_newlines(text: ColumnOrName) -> Column:
    """Remove newlines, then trim. Words separated only by a newline are concatenated."""
    return trim(replace(column(text), lit("\n")))


def clean_text(text: ColumnOrName) -> Column:
    """Apply the standard cleaning: strip tags, replace newlines with spaces and trim."""
    return newlines_to_space(strip_tags(text))


def word_count(text: ColumnOrName) -> Column:
    """Count whitespace-delimited words."""
    return array_size(regexp_extract_all(column(text), lit(_WORD), 1)).cast("long")


def raw_word_count(text: ColumnOrName) -> Column:
    """Count words for profiling, treating null text as one placeholder word."""
    return coalesce(word_count(text), lit(1))
