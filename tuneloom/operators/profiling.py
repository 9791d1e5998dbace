"""Profiling of raw tables: shape, missing values and text lengths."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    explode,
    get,
    inline,
    isnull,
    lit,
    max_by,
    min_by,
    struct,
    when,
    zeroifnull,
)

from tuneloom.functions.numbers import QUARTILES
from tuneloom.functions.text import raw_word_count
from tuneloom.operators.cleaning import is_present
from tuneloom.operators.distributions import summarize
from tuneloom.operators.duplicates import deduplicate_keep_first, first_by_order
from tuneloom.operators.quantiles import fill_missing_groups

#: Maps each text field of a pair to its length column.
LENGTH_COLUMN_BY_FIELD = {"question": "q_len", "answer": "a_len"}
LENGTH_COLUMNS = list(LENGTH_COLUMN_BY_FIELD.values())


def with_raw_lengths(pairs: DataFrame) -> DataFrame:
    """Add `q_len` and `a_len`, the word counts of the raw texts. A missing text counts as one word."""
    return pairs.withColumns(
        {
            length: raw_word_count(field)
            for field, length in LENGTH_COLUMN_BY_FIELD.items()
        }
    )


def first_row_lengths(pairs: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Return the `row_id` and raw word counts of each question's first row, without shuffling answer text."""
    deduplicated = deduplicate_keep_first(
        pairs.select("question", "row_id", "answer", *carry),
        a_len=first_by_order(raw_word_count("answer")),
    )
    return deduplicated.select(
        "row_id", raw_word_count("question").alias("q_len"), "a_len", *carry
    )


def shape(df: DataFrame) -> DataFrame:
    """Return one row with `n_rows` and `n_columns`."""
    return df.agg(count("*").alias("n_rows"), lit(len(df.columns)).alias("n_columns"))


def profile_columns(
    df: DataFrame, key: str = "question", order: str = "row_id"
) -> DataFrame:
    """Report each column's type and missing count, for all rows ("raw") and the first per key ("deduplicated").

    Both stages are computed in one scan, which shuffles only the key and a few counters.
    """
    presence_flags = [is_present(field).cast("long") for field in df.schema]
    per_key = df.groupBy(key).agg(
        count("*").alias("raw"),
        lit(1).alias("deduplicated"),
        *[F.sum(flag).alias(f"raw_{i}") for i, flag in enumerate(presence_flags)],
        *[
            first_by_order(flag, order).alias(f"deduplicated_{i}")
            for i, flag in enumerate(presence_flags)
        ],
    )
    column_stats = [
        struct(
            lit(stage).alias("stage"),
            lit(i).alias("position"),
            zeroifnull(F.sum(stage)).alias("n_rows"),
            zeroifnull(F.sum(f"{stage}_{i}")).alias("n_present"),
        )
        for stage in ("raw", "deduplicated")
        for i in range(len(presence_flags))
    ]
    names, types = map(list, zip(*df.dtypes))
    return (
        per_key.agg(array(*column_stats).alias("lines"))
        .select(inline("lines"))
        .select(
            "stage",
            get(lit(names), "position").alias("column_name"),
            "position",
            lit(len(names)).alias("n_columns"),
            get(lit(types), "position").alias("data_type"),
            "n_rows",
            (col("n_rows") - col("n_present")).alias("n_missing"),
            "n_present",
        )
    )


def profile_pairs(pairs: DataFrame) -> DataFrame:
    """Report row, null and duplicate counts per text field, plus word-count statistics after deduplication."""
    copies = col("copies")
    deduplicated = deduplicate_keep_first(
        pairs.select("question", "row_id", "answer"),
        a_len=first_by_order(raw_word_count("answer")),
        copies=count("*"),
        null_answer=count_if(isnull("answer")),
    )

    def build_field_stats(field: str, length: Column, n_null: Column) -> Column:
        return struct(
            lit(field).alias("field"), length.alias("value"), n_null.alias("n_null")
        )

    field_stats = array(
        build_field_stats(
            "question", raw_word_count("question"), when(isnull("question"), copies)
        ),
        build_field_stats("answer", col("a_len"), col("null_answer")),
    )
    totals = {
        "n_rows": copies,
        "n_null": col("n_null"),
        "n_repeated": when(copies > 1, copies),
    }
    counts = (
        deduplicated.select("row_id", "copies", inline(field_stats))
        .groupBy("field", "value")
        .agg(
            count("*").alias("n"),
            F.min("row_id").alias("row_id"),
            *[F.sum(row_count).alias(name) for name, row_count in totals.items()],
        )
    )
    extra_aggs = [
        max_by("row_id", "value").alias("longest_row_id"),
        *[F.sum(name).alias(name) for name in totals],
    ]
    return (
        fill_missing_groups(
            list(LENGTH_COLUMN_BY_FIELD),
            "field",
            summarize(counts, ["field"], *extra_aggs),
            counts=["n", *totals],
        )
        .withColumnsRenamed(
            {"n": "n_kept", "min_value": "min_len", "max_value": "max_len"}
        )
        .select(
            "field",
            *totals,
            "n_kept",
            "mean",
            "std",
            "min_len",
            *QUARTILES,
            "max_len",
            "longest_row_id",
        )
    )


def longest(
    df: DataFrame, lengths: DataFrame, columns: Sequence[str], key: str = "row_id"
) -> DataFrame:
    """Return the row of `df` that maximizes each of the `columns` of `lengths`, with the column name in `measure`.

    Ties are broken by the lowest key. The rows are fetched with a filter that is pushed down to the scan of `df`.
    """
    longest_keys = lengths.agg(
        *[_key_of_longest(name, key) for name in columns]
    ).first()
    labels = [
        when(col(key) == longest_key, name)
        for name, longest_key in zip(columns, longest_keys)
    ]
    matched = df.filter(col(key).isin(*longest_keys))
    return matched.select(explode(array_compact(array(*labels))).alias("measure"), "*")


def _key_of_longest(length: str, key: str = "row_id") -> Column:
    return min_by(key, struct(-col(length), key))
