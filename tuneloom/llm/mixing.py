"""Mix sources by target weight, sampling each source to exactly its word budget.

A source is repeated for as many full epochs as fit in its budget. For the final partial epoch, its documents are
sorted by a seeded hash, and prefix sums of their sizes determine the cutoff. No Python runs on the executors.

Null is treated as a separate source. Null texts and texts with no words have size 0 and are never sampled. Duplicate
rows are separate documents. The result depends only on the rows and the seed, not on row order or partitioning.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    sequence,
    split,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tuneloom.functions.numbers import integer_divide
from tuneloom.llm.corpus import Corpus, field, unwrap_struct
from tuneloom.llm.expressions import (
    WHITESPACE_PATTERN,
    NON_WHITESPACE_PATTERN,
    count_words,
)
from tuneloom.llm.workspace import Materializer, workspace
from tuneloom.operators.joins import broadcast_if_small, skew_aware_join
from tuneloom.operators.ordering import with_position
from tuneloom.runtime.scratch import stage
from tuneloom.runtime.session import shuffle_partitions, slice_rows
from tuneloom.validation import require_positive

_PRECEDING_ROWS = (Window.unboundedPreceding, -1)
# Ranges are hash-partitioned, so several are needed per partition to distribute a source evenly.
_RANGES_PER_PARTITION = 4


@dataclass(frozen=True)
class Mixture:
    """Settings that split `scale` times the corpus word count by weight, capping each source at `max_epochs` epochs.

    `weights` is either a mapping from source to weight, defaulting to 0, or a sequence cycled over the sources in
    code point order, nulls last. A capped source's excess budget is redistributed to the others by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (3, 1, 2)
    scale: float = 1.5
    max_epochs: int = 2
    seed: int = 0

    def __post_init__(self) -> None:
        require_positive(
            scale=self.scale,
            max_epochs=self.max_epochs,
            number_of_weights=len(self.weights),
        )
        if (
            min(
                self.weights.values()
                if isinstance(self.weights, Mapping)
                else self.weights
            )
            < 0
        ):
            raise ValueError("weights must not be negative")


def plan_mixture(
    docs: DataFrame,
    mixture: Mixture = Mixture(),
    source_column: str = "source",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's `doc_id`, `size`, `source_size`, source `target`, `taken` and `source`. Counts are in words."""
    texts = Corpus.of(docs, id_column).select(
        doc_id=id_column, source=source_column, text=text_column
    )
    return _build_mixture_plan(texts, mixture).drop("row")


def mix_sources(
    docs: DataFrame,
    mixture: Mixture = Mixture(),
    source_column: str = "source",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the mixed corpus with the input columns and one row per sampled copy of a document.

    At most one row per source is truncated, at the word that exhausts the budget.
    """
    corpus = Corpus.of(docs, id_column)
    plan = _build_mixture_plan(
        corpus.select(doc_id=id_column, source=source_column, text=text_column), mixture
    )
    sampled = broadcast_if_small(
        plan.filter(col("taken") > 0).select("row", "size", "taken")
    )
    words_left = explode(sequence("taken", lit(1), -col("size")))
    copies = corpus.rows.join(sampled, "row").withColumn("words_left", words_left)
    text = field(text_column)
    prefix_words = F.slice(
        split(text, f"(?<={NON_WHITESPACE_PATTERN})(?={WHITESPACE_PATTERN})"),
        1,
        col("words_left").cast("int"),
    )
    truncated_text = when(
        col("words_left") < col("size"), concat_ws("", prefix_words)
    ).otherwise(text)
    return unwrap_struct(copies, **{text_column: truncated_text})


def _build_mixture_plan(texts: DataFrame, mixture: Mixture) -> DataFrame:
    sort_key = xxhash64(lit(mixture.seed), "doc_id", "text").alias("key")
    with workspace(texts.sparkSession) as materialize:
        doc_sizes = materialize(
            texts.select(
                "row", "doc_id", "source", count_words("text").alias("size"), sort_key
            )
        )
        sources = materialize(
            doc_sizes.groupBy("source").agg(
                count("*").alias("n_docs"), F.sum("size").alias("source_size")
            )
        )
        sources = _with_targets(
            materialize(_with_weights(sources, mixture.weights)), mixture
        )
        doc_offsets = _with_word_offsets(
            skew_aware_join(doc_sizes, sources, "source", "n_docs", "row"),
            doc_sizes.count(),
            materialize,
        )

        budget = F.round("target").cast("long")
        source_size = greatest("source_size", lit(1))
        partial_epoch_words = least(
            greatest(budget % source_size - col("words_before"), lit(0)), "size"
        )
        sampled_words = (
            integer_divide(budget, source_size) * col("size") + partial_epoch_words
        )
        return stage(
            doc_offsets.select(
                "row",
                "doc_id",
                "size",
                "source_size",
                "target",
                sampled_words.alias("taken"),
                "source",
            )
        )


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        weight = when(lit(False), 0.0)
        for source, value in weights.items():
            weight = weight.when(col("source").eqNullSafe(source), float(value))
        return sources.withColumn("weight", weight.otherwise(0.0))
    ranked = with_position(
        sources.withColumn("unnamed", col("source").isNull()), [], ["unnamed", "source"]
    )
    weight = get(
        lit([float(value) for value in weights]),
        (col("position") % len(weights)).cast("int"),
    )
    return ranked.select(*sources.columns, weight.alias("weight"))


def _with_targets(sources: DataFrame, mixture: Mixture) -> DataFrame:
    """Add each source's `target` by water-filling: raise the words per unit of weight until no new source is capped."""
    weight = col("weight")
    cap = col("source_size") * mixture.max_epochs
    budget = mixture.scale * (sources.agg(F.sum("source_size")).first()[0] or 0)
    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = cap <= weight * words_per_weight
        totals = (
            count_if(is_capped),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
        )
        n_capped, capped_words, uncapped_weight = (
            sources.filter(weight > 0).agg(*totals).first()
        )
        if n_capped <= prev_n_capped or not uncapped_weight:
            return sources.withColumn(
                "target", least(cap.cast("double"), weight * words_per_weight)
            )
        words_per_weight = (budget - (capped_words or 0)) / uncapped_weight
        prev_n_capped = n_capped


def _with_word_offsets(
    rows: DataFrame, n_rows: int, materialize: Materializer
) -> DataFrame:
    """Add per-source prefix sums of `size` in key order. Keys are uniform, so equal-width key ranges are balanced."""
    rows_per_range = (
        n_rows // (_RANGES_PER_PARTITION * shuffle_partitions(rows.sparkSession)) + 1
    )
    n_ranges = ceil(col("n_docs") / min(rows_per_range, slice_rows(rows.sparkSession)))
    rows = rows.withColumn(
        "range",
        struct("source", floor((col("key") / 2.0**64 + 0.5) * n_ranges).alias("n")),
    )
    preceding_ranges = (
        Window.partitionBy("range.source")
        .orderBy("range.n")
        .rowsBetween(*_PRECEDING_ROWS)
    )
    totals = rows.groupBy("range").agg(F.sum("size").alias("size"))
    offsets = materialize(
        totals.select(
            "range", zeroifnull(F.sum("size").over(preceding_ranges)).alias("offset")
        )
    )
    preceding_rows = (
        Window.partitionBy("range")
        .orderBy("key", "doc_id", "row")
        .rowsBetween(*_PRECEDING_ROWS)
    )
    offset_in_range = zeroifnull(F.sum("size").over(preceding_rows))
    return rows.join(offsets, "range").withColumn(
        "words_before", col("offset") + offset_in_range
    )
