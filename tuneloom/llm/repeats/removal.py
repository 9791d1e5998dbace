"""Find and remove repeated substrings with a distributed suffix sort.

Only suffixes that may share a prefix need to be sorted together, so suffixes are hash-partitioned into buckets by
anchor (see `fragments`). Each bucket's suffix array is built with the difference-cover algorithm: sort the sampled
triples, recursively sort their ranks, and merge in the unsampled suffixes. Prefixes of adjacent suffixes are then
compared byte by byte. Before any text is shuffled, counts are used to prune data that needs no sorting: suffixes
whose anchor is unique in the corpus, and all but one copy of identical fragments.

A Python worker needs enough memory for several times the size of the largest text.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    first,
    get,
    inline,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    pmod,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tuneloom.functions.numbers import integer_divide
from tuneloom.llm.corpus import Corpus, field, unwrap_struct
from tuneloom.llm.expressions import let, null_to_empty
from tuneloom.llm.repeats.fragments import (
    FRAGMENT_SCHEMA,
    SUFFIX_RANGE_SCHEMA,
    WORD_BYTES,
    cut_fragments,
    encode_words,
    find_duplicate_windows,
)
from tuneloom.llm.workspace import Materializer, workspace
from tuneloom.operators.joins import (
    skew_aware_join,
    join_sparse_lookup,
    build_key_prefilter,
)
from tuneloom.runtime.scratch import ship_package, stage
from tuneloom.validation import require_positive

MIN_REPEAT_BYTES = 400
MIN_REPEAT_WORDS = 51

_MAX_ANCHOR_BYTES = 1 << 20
# Target bucket size, small enough to sort within the CPU cache.
_SHARE_BYTES = 1 << 16
# Fragments of a skewed anchor are repartitioned with `reach` divided by this factor.
_REFINEMENT_FACTOR = 20
_SPANS_TYPE = "array<struct<start: int, end: int>>"


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_REPEAT_BYTES,
    max_anchor_bytes: int = _MAX_ANCHOR_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
    min_words: int | None = None,
) -> DataFrame:
    """Remove every substring of at least `min_bytes` UTF-8 bytes that occurs more than once in the corpus.

    All occurrences are removed, including overlapping ones and those within one document. Matches never cross
    document boundaries. Each input row produces `doc_id`, `n_bytes`, `spans` (the maximal removed byte ranges, end
    exclusive), `kept` (the remaining bytes) and `text` (`kept` decoded, with U+FFFD for characters split by a span).

    A repeated passage can fall below `min_bytes` if it has short words or different line wrapping. If `min_words`
    is set, word sequences are also suffix-sorted, and `word_spans` lists the maximal word ranges covered by repeated
    sequences of that many words. These are reported but not removed. Words are compared by 32-bit hash.

    Nothing is removed from null or short texts. Duplicate rows count as repeats of each other. `max_anchor_bytes`
    limits the text sent to a task for a single anchor and does not affect the result.
    """
    rows = _with_repeats(
        Corpus.of(docs, id_column), text_column, min_bytes, min_words, max_anchor_bytes
    )
    output_columns = [
        "n_bytes",
        "spans",
        "kept",
        "text",
        *(["word_spans"] if min_words else []),
    ]
    return rows.select(field(id_column).alias("doc_id"), *output_columns)


def drop_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_REPEAT_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Deduplicate the text column as in `remove_repeats`, preserving all rows and columns. Null text stays null."""
    rows = _with_repeats(
        Corpus.of(docs, id_column), text_column, min_bytes, None, _MAX_ANCHOR_BYTES
    )
    return unwrap_struct(
        rows,
        **{
            text_column: when(size("spans") > 0, col("text")).otherwise(
                field(text_column)
            )
        }
    )


def _with_repeats(
    corpus: Corpus,
    text_column: str,
    min_bytes: int,
    min_words: int | None,
    max_anchor_bytes: int,
) -> DataFrame:
    require_positive(
        min_bytes=min_bytes, min_words=min_words or 1, max_anchor_bytes=max_anchor_bytes
    )
    ship_package(corpus.rows.sparkSession)
    data = null_to_empty(field(text_column)).cast("binary")
    texts = corpus.rows.select("row", data.alias("data"))
    repeated_spans = _find_repeated_spans(texts, min_bytes, max_anchor_bytes)
    if min_words:
        encoded_texts = texts.mapInArrow(encode_words, "row long, data binary")
        encoded_spans = _find_repeated_spans(
            encoded_texts, min_words * WORD_BYTES, max_anchor_bytes
        )
        word_spans = encoded_spans.select(
            "row", transform("spans", _align_to_word_boundaries).alias("word_spans")
        )
        repeated_spans = stage(repeated_spans.join(word_spans, "row", "full"))
    return (
        join_sparse_lookup(corpus.rows, repeated_spans, "row", "left")
        .withColumns(
            {
                name: coalesce(name, array().cast(_SPANS_TYPE))
                for name in repeated_spans.columns[1:]
            }
        )
        .withColumns(
            {"n_bytes": F.length(data).cast("long"), "kept": let(data, _remove_spans)}
        )
        .withColumn("text", make_valid_utf8(col("kept").cast("string")))
    )


def _find_repeated_spans(
    texts: DataFrame, length: int, max_anchor_bytes: int
) -> DataFrame:
    """Return the maximal `spans` covered by repeated `length`-byte substrings, omitting rows without repeats."""
    with workspace(texts.sparkSession) as materialize:
        suffixes = _find_repeated_suffixes(
            texts, length, max(length * 3 // 4, 1), max_anchor_bytes, materialize
        )
        ends = col("stop") + (length - 1)
        # Sorting starts and ends independently covers the same bytes and eliminates nested spans.
        sorted_spans = arrays_zip(
            sort_array(collect_list("start")), sort_array(collect_list(ends))
        ).cast(_SPANS_TYPE)
        return stage(
            suffixes.groupBy("row").agg(let(sorted_spans, _merged).alias("spans"))
        )


def _align_to_word_boundaries(span: Column) -> Column:
    start = integer_divide(span["start"] + (WORD_BYTES - 1), WORD_BYTES)
    end = integer_divide(span["end"], WORD_BYTES)
    return struct(start.cast("int").alias("start"), end.cast("int").alias("end"))


def _find_repeated_suffixes(
    texts: DataFrame,
    length: int,
    reach: int,
    max_anchor_bytes: int,
    materialize: Materializer,
) -> DataFrame:
    """Return the ranges of suffixes whose first `length` bytes occur more than once in `texts`."""
    fragments = materialize(
        texts.mapInArrow(
            partial(cut_fragments, length=length, reach=reach), FRAGMENT_SCHEMA
        )
    )
    repeated_anchors = materialize(
        fragments.groupBy("anchor").count().filter(col("count") > 1)
    )
    fragments = build_key_prefilter(repeated_anchors.select("anchor"))(fragments)
    candidates = materialize(
        skew_aware_join(fragments, repeated_anchors, "anchor", "count", "row").drop(
            "count"
        )
    )

    first_value_aggs = [
        first(name).alias(name) for name in ("anchor", "row", "start", "stop")
    ]
    distinct_fragments = materialize(
        candidates.groupBy("digest").agg(count("*").alias("copies"), *first_value_aggs)
    )
    duplicate_digests = distinct_fragments.filter(col("copies") > 1).select(
        "digest", "copies"
    )
    repeated_ranges = skew_aware_join(
        candidates, duplicate_digests, "digest", "copies", "row"
    ).select("row", "start", "stop")

    n_bytes = col("stop") - col("start") + (length - 1)
    anchors_to_sort = materialize(
        distinct_fragments.groupBy("anchor")
        .agg(
            count("*").alias("n_variants"),
            F.sum(n_bytes).alias("n_bytes"),
            F.min("copies").alias("fewest"),
        )
        .filter((col("n_variants") > 1) & (col("fewest") == 1))
        .withColumn("crowded", (col("n_bytes") > max_anchor_bytes) & lit(reach > 1))
    )
    bytes_by_skew_flag = dict(
        anchors_to_sort.groupBy("crowded").sum("n_bytes").collect()
    )
    if not bytes_by_skew_flag:
        return repeated_ranges
    fragment_data = _with_fragment_bytes(
        skew_aware_join(
            distinct_fragments, anchors_to_sort, "anchor", "n_variants", "row"
        ),
        texts,
        length,
        materialize,
    )

    bucket_id = pmod(
        xxhash64("anchor"), lit(bytes_by_skew_flag.get(False, 0) // _SHARE_BYTES + 1)
    )
    buckets = (
        fragment_data.filter(~col("crowded"))
        .select(bucket_id.alias("share"), "row", "start", "data")
        .groupBy("share")
    )
    repeated_ranges = repeated_ranges.union(
        buckets.applyInArrow(
            lambda table: find_duplicate_windows(table, length), SUFFIX_RANGE_SCHEMA
        )
    )
    if True not in bytes_by_skew_flag:
        return repeated_ranges

    # Recurse on skewed anchors: hashing longer substrings separates occurrences of a frequent passage by context.
    # In the base case (reach == 1), the anchor is the hash of the whole window.
    skewed_fragments = fragment_data.filter("crowded")
    skewed_texts = skewed_fragments.select(col("piece").alias("row"), "data")
    relative_ranges = _find_repeated_suffixes(
        skewed_texts,
        length,
        max(reach // _REFINEMENT_FACTOR, 1),
        max_anchor_bytes,
        materialize,
    )
    fragment_offsets = skewed_fragments.select(
        "piece", "row", col("start").alias("origin")
    )
    ranges_with_offsets = relative_ranges.withColumnRenamed("row", "piece").join(
        fragment_offsets, "piece"
    )
    return repeated_ranges.union(
        ranges_with_offsets.select(
            "row", col("origin") + col("start"), col("origin") + col("stop")
        )
    )


def _with_fragment_bytes(
    fragments: DataFrame, texts: DataFrame, length: int, materialize: Materializer
) -> DataFrame:
    """Extract each fragment's bytes from its source text and assign it a unique `piece` id."""

    def extract_fragments(data: Column) -> Column:
        def with_data(fragment: Column) -> Column:
            n_bytes = fragment["stop"] - fragment["start"] + (length - 1)
            return fragment.withField(
                "data", substring(data, fragment["start"] + 1, n_bytes)
            )

        return transform("own", with_data)

    fragments_by_row = fragments.groupBy("row").agg(
        collect_list(struct("anchor", "crowded", "start", "stop")).alias("own")
    )
    fragment_data = join_sparse_lookup(
        texts, materialize(fragments_by_row), "row"
    ).select("row", inline(let(col("data"), extract_fragments)))
    return materialize(fragment_data.withColumn("piece", monotonically_increasing_id()))


def _merged(spans: Column) -> Column:
    """Merge adjacent and overlapping spans. Both starts and ends must be in ascending order."""
    opening_spans = F.filter(
        spans,
        lambda span, i: coalesce(span["start"] > get(spans, i - 1)["end"], lit(True)),
    )
    closing_spans = F.filter(
        spans,
        lambda span, i: coalesce(span["end"] < get(spans, i + 1)["start"], lit(True)),
    )
    return arrays_zip(opening_spans["start"], closing_spans["end"]).cast(_SPANS_TYPE)


def _remove_spans(data: Column) -> Column:
    starts = concat(array(lit(0)), "spans.end")
    ends = concat("spans.start", array(F.length(data)))
    # array_join only accepts strings. Casts between binary and string are lossless, even for partial characters.
    gaps = zip_with(
        starts,
        ends,
        lambda start, end: substring(data, start + 1, end - start).cast("string"),
    )
    return array_join(gaps, "").cast("binary")
