"""Small corpora for the operator tests. All text is synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.helpers import frame

DOCS_SCHEMA = "doc_id long, text string"
DOCS_WITH_SOURCE_SCHEMA = f"{DOCS_SCHEMA}, source string"
PAGES_SCHEMA = "page_id long, url string, html string"
#: Names that collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = [
    "row",
    "doc",
    "data",
    "size",
    "count",
    "hash",
    "key",
    "digest",
    "n_words",
    "kept",
    "spans",
    "a.b",
]


def generate_text(rng: random.Random, n_words: int, vocab_size: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Return the text with randomly chosen words replaced or removed."""
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = rng.choice(["", f"x{rng.randrange(50)}"])
    return " ".join(words)


def documents(
    spark: SparkSession, rows: list[tuple], schema: str = DOCS_SCHEMA
) -> DataFrame:
    """Build a multi-partition DataFrame with extra columns whose names collide with the operators' internal ones."""
    extra_columns = [lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    return frame(spark, rows, schema).repartition(3).select("*", *extra_columns)


def sort_rows(rows: list[tuple]) -> list[tuple]:
    """Sort rows with nulls first, in the same order as `tests.helpers.to_sorted_tuples`."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
