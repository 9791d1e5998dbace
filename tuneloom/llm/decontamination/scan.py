"""Scan documents for all word n-grams (windows) of a benchmark.

A-Z are lowercased, and words are runs of ASCII letters, digits and non-ASCII characters. An item shorter than the
window size is a single window; a null text or one without words has no windows and is never contaminated. Duplicate
documents get the same result. Items that share an id count as one, and items with a null id produce hits but are
omitted from `item_ids`. A Python worker needs several times the size of the largest text in memory.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_union,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    flatten,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from tuneloom.llm.arrays import chunk_texts
from tuneloom.llm.corpus import Corpus, wrap_in_struct, field, unwrap_struct
from tuneloom.llm.decontamination.wu_manber import MATCHES_TYPE, Searcher
from tuneloom.llm.expressions import null_to_empty
from tuneloom.runtime.scratch import ship_package, stage
from tuneloom.validation import require_positive

_SEARCHED_BYTES = 4 << 20


@dataclass(frozen=True)
class Contamination:
    """A document is contaminated if benchmark windows cover at least `percent` of its words, and at least one word.

    Search tables are built from about `block_bytes` of benchmark text at a time and are roughly 10 times that size.
    Each pass over the documents uses as many tables as fit in `pass_bytes` per Python worker, and at least one. A
    single-pass scan needs no shuffle. Neither size setting affects the result.
    """

    window_words: int = 13
    percent: float = 5
    block_bytes: int = 8 << 20
    pass_bytes: int = 512 << 20

    def __post_init__(self) -> None:
        require_positive(
            window_words=self.window_words,
            block_bytes=self.block_bytes,
            pass_bytes=self.pass_bytes,
        )


def benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: Contamination = Contamination(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's `doc_id`, `n_words`, `hit_words` (zero-based positions), sorted `item_ids` and `contaminated`.

    `benchmark` must have `item_id` and `text` columns.
    """
    matches_df = _find_matches(docs, benchmark, rule, id_column, text_column)
    return matches_df.select(
        field(id_column).alias("doc_id"),
        "n_words",
        "hit_words",
        "item_ids",
        "contaminated",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: Contamination = Contamination(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the uncontaminated rows, preserving the input columns."""
    return unwrap_struct(
        _find_matches(docs, benchmark, rule, id_column, text_column).filter(
            ~col("contaminated")
        )
    )


def _find_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: Contamination,
    id_column: str,
    text_column: str,
) -> DataFrame:
    ship_package(docs.sparkSession)
    passes = _broadcast_searchers(benchmark, rule)
    text = field(text_column)
    first_searchers, is_last_pass = next(passes)
    corpus_df = (
        wrap_in_struct(docs) if is_last_pass else Corpus.of(docs, id_column).rows
    )
    matches_df = corpus_df.withColumn("found", _search(text, first_searchers)).select(
        *corpus_df.columns, "found.*"
    )
    if not is_last_pass:
        matches_df = matches_df.join(
            _scan_for_hits(corpus_df, text, (searchers for searchers, _ in passes)),
            "row",
            "left",
        )
        extra_hits = {
            name: coalesce(col("more")[name], array())
            for name in ("hit_words", "item_ids")
        }
        matches_df = matches_df.withColumns(
            {
                name: sort_array(array_union(name, extra_hits[name]))
                for name in extra_hits
            }
        )
    n_hit_words = size("hit_words").cast("long")
    return matches_df.withColumns(
        {
            "item_ids": sort_array(array_distinct(array_compact("item_ids"))),
            "contaminated": (n_hit_words > 0)
            & (100 * n_hit_words >= rule.percent * col("n_words")),
        }
    )


def _broadcast_searchers(
    benchmark: DataFrame, rule: Contamination
) -> Iterator[tuple[list[Broadcast], bool]]:
    """Yield each pass's broadcast searchers and whether it is the last pass. The driver builds one block at a time."""
    items_df = benchmark.select(
        col("item_id").cast("string"), null_to_empty("text").alias("text")
    )
    n_blocks = (
        items_df.agg(F.sum(octet_length("text") + 8)).first()[0] or 0
    ) // rule.block_bytes + 1
    if n_blocks > 1:
        items_df = stage(items_df.distinct())
    searchers, n_bytes = [], 0
    for block_id in range(n_blocks):
        block = items_df.filter(
            pmod(xxhash64("item_id", "text"), n_blocks) == block_id
        ).toArrow()
        searcher = Searcher.of(
            block["item_id"].combine_chunks(),
            block["text"].combine_chunks(),
            rule.window_words,
        )
        if searchers and n_bytes + searcher.n_bytes > rule.pass_bytes:
            yield searchers, False
            searchers, n_bytes = [], 0
        searchers.append(benchmark.sparkSession.sparkContext.broadcast(searcher))
        n_bytes += searcher.n_bytes
    yield searchers, True


def _scan_for_hits(
    corpus_df: DataFrame, text: Column, passes: Iterator[list[Broadcast]]
) -> DataFrame:
    """Run the passes sequentially, materializing only the hits. Duplicates have distinct row ids, avoiding key skew."""

    def run_pass(searchers: list[Broadcast]) -> DataFrame:
        matches_df = corpus_df.select("row", _search(text, searchers).alias("found"))
        hits_df = stage(matches_df.filter(size("found.hit_words") > 0))
        for searcher in searchers:
            searcher.unpersist()
        return hits_df

    agg_exprs = [
        flatten(collect_list(col("found")[name])).alias(name)
        for name in ("hit_words", "item_ids")
    ]
    return (
        reduce(DataFrame.union, map(run_pass, passes))
        .groupBy("row")
        .agg(struct(*agg_exprs).alias("more"))
    )


def _search(text: Column, searchers: list[Broadcast]) -> Column:
    @arrow_udf(MATCHES_TYPE)
    def search(texts: pa.Array) -> pa.Array:
        first, *others = (searcher.value for searcher in searchers)
        return pa.concat_arrays(
            [
                first.search(texts[chunk], *others)
                for chunk in chunk_texts(texts, _SEARCHED_BYTES)
            ]
        )

    # Mark the UDF nondeterministic so Spark does not duplicate it when pushing down a filter on its result.
    return search.asNondeterministic()(text)
