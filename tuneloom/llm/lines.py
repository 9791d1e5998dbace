"""Deduplicate frequent lines across documents, using LSM-style sorted runs of line hashes.

Documents are ingested in batches. A sort-merge anti join against the stored runs removes the hashes already known
to be frequent, and the rest of the batch is written as a new run. Runs are bucketed and sorted by hash, so joins
do not need to shuffle or sort them. No Python runs on the executors.
"""

import string
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_percentile,
    array,
    array_compact,
    array_distinct,
    array_except,
    btrim,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    equal_null,
    explode,
    get,
    inline,
    isnotnull,
    length,
    lit,
    md5,
    min_by,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    translate,
    unhex,
    when,
)

from tuneloom.llm.corpus import Corpus, field, unwrap_struct
from tuneloom.llm.expressions import ASCII_WHITESPACE, null_to_empty
from tuneloom.llm.workspace import workspace
from tuneloom.operators.joins import (
    broadcast_if_small,
    skew_aware_join,
    join_sparse_lookup,
    build_key_prefilter,
)
from tuneloom.runtime import files
from tuneloom.runtime.scratch import scratch_path, stage
from tuneloom.runtime.session import bucket_bytes, shuffle_partitions, unless_set
from tuneloom.sources.versions import Commit, VersionedOutput
from tuneloom.validation import require_positive

# `keeper` is the largest id of any document containing the line, within the first `batch` where the line occurs.
_RUN_SCHEMA = "hash binary, n_docs bigint, keeper bigint, batch bigint"
_RUN_ROWS_TYPE = f"array<struct<{_RUN_SCHEMA}>>"
# Each bucket of a run is one sorted file. Without this, Spark would sort it again for every join.
_BUCKET_ORDERING_CONF = {"spark.sql.legacy.bucketedTableScan.outputOrdering": "true"}


class LineRunStore:
    """Sorted runs of line hashes stored at `path`. Every `fan_in` runs on a level are compacted into one on the next.

    A line is frequent if it has at least `min_chars` code points after normalization and occurs in at least
    `min_docs` documents. These two settings cannot change after the first batch.

    A new store has one bucket per shuffle partition. Before each delivery, the bucket count is doubled until buckets
    average at most ``spark.tuneloom.bucketBytes`` and the count exceeds half the number of shuffle partitions.
    Rebucketing costs one full compaction and keeps task size bounded as the store grows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        min_chars: int = 20,
        min_docs: int = 3,
        fan_in: int = 3,
    ):
        if fan_in < 2:
            raise ValueError(f"fan_in must be at least 2, not {fan_in}")
        self.spark = spark
        self.output = VersionedOutput(spark, path)
        self.min_chars = min_chars
        self.min_docs = min_docs
        self.fan_in = fan_in
        metadata = self.output.latest().notes
        if metadata.get("rule", [min_chars, min_docs]) != [min_chars, min_docs]:
            raise ValueError(
                f"{path} was built with min_chars and min_docs of {metadata['rule']}"
            )

    def levels(self) -> list[int]:
        """Return the compaction level of each current run, oldest first."""
        return self.output.latest().notes.get("levels", [])

    def add(self, batches: Iterable[DataFrame], delivery: str | None = None) -> None:
        """Ingest batches of `doc_id` and line `hashes` in order, unless the named `delivery` is already committed.

        All batches are committed atomically.
        """
        last_commit = self.output.latest()
        deliveries = last_commit.notes.get("deliveries", [])
        if delivery is not None and delivery in deliveries:
            return
        runs = list(last_commit.folders)
        levels = self.levels()
        n_batches = last_commit.notes.get("n_batches", 0)
        n_buckets = self._buckets_after(last_commit)
        if runs and n_buckets != last_commit.notes["n_buckets"]:
            runs = [
                self._write(
                    self._merged(runs, last_commit.notes["n_buckets"]),
                    n_buckets,
                    last_commit,
                )
            ]
            levels = levels[:1]
        for batch in batches:
            lines = batch.select(
                "doc_id", explode(array_distinct(array_compact("hashes"))).alias("hash")
            )
            entries = lines.groupBy(unhex("hash").alias("hash")).agg(
                count("*"), F.max("doc_id"), lit(n_batches)
            )
            for run in runs:
                known_frequent = self._read(run, n_buckets).filter(
                    col("n_docs") >= self.min_docs
                )
                entries = entries.join(known_frequent.hint("merge"), "hash", "anti")
            runs = [*runs, self._write(entries, n_buckets, last_commit)]
            levels = [*levels, 0]
            n_batches = n_batches + 1
            while levels[-self.fan_in :] == [levels[-1]] * self.fan_in:
                runs[-self.fan_in :] = [
                    self._write(
                        self._merged(runs[-self.fan_in :], n_buckets),
                        n_buckets,
                        last_commit,
                    )
                ]
                levels[-self.fan_in :] = [levels[-1] + 1]
        settings = {"rule": [self.min_chars, self.min_docs], "n_buckets": n_buckets}
        self.output.commit(
            last_commit,
            runs,
            levels=levels,
            n_batches=n_batches,
            deliveries=[*deliveries, delivery],
            **settings,
        )

    def frequent(self) -> DataFrame:
        """Return the `hash` and `keeper` of each frequent line. The result is empty before the first batch."""
        last_commit = self.output.latest()
        empty_run = self.spark.range(0).select(inline(array().cast(_RUN_ROWS_TYPE)))
        merged = (
            self._merged(last_commit.folders, last_commit.notes["n_buckets"])
            if last_commit.folders
            else empty_run
        )
        return merged.filter(col("n_docs") >= self.min_docs).select("hash", "keeper")

    def _buckets_after(self, last_commit: Commit) -> int:
        n_partitions = shuffle_partitions(self.spark)
        n_buckets = last_commit.notes.get("n_buckets", n_partitions)
        n_bytes = sum(
            files.folder_size(self.spark, self.output.locate(run))
            for run in last_commit.folders
        )
        while (
            n_bytes > n_buckets * bucket_bytes(self.spark)
            or 2 * n_buckets <= n_partitions
        ):
            n_buckets *= 2
        return n_buckets

    def _merged(self, runs: list[str], n_buckets: int) -> DataFrame:
        by_hash = reduce(
            DataFrame.union, [self._read(run, n_buckets) for run in runs]
        ).groupBy("hash")
        return by_hash.agg(
            F.sum("n_docs").alias("n_docs"),
            min_by("keeper", "batch").alias("keeper"),
            F.min("batch"),
        )

    def _read(self, run: str, n_buckets: int) -> DataFrame:
        with self._bucketed_table(run, n_buckets) as table:
            # Hashes are never null. Spark 4.1 treats a union of unfiltered scans as bucketed even though it misaligns
            # their buckets, which leaves groups unmerged. Adding any filter keeps the buckets aligned.
            return self.spark.table(table).filter(isnotnull("hash"))

    def _write(self, entries: DataFrame, n_buckets: int, last_commit: Commit) -> str:
        run = self.output.new_folder(last_commit)
        with self._bucketed_table(run, n_buckets) as table, unless_set(
            self.spark, _BUCKET_ORDERING_CONF
        ):
            entries.repartition(n_buckets, "hash").write.insertInto(table)
        return run

    @contextmanager
    def _bucketed_table(self, run: str, n_buckets: int) -> Iterator[str]:
        """Register a run as an external table during planning, since Spark only reads bucketing from the catalog."""
        table = f"line_run_{uuid.uuid4().hex}"
        location = self.output.locate(run).replace("\\", "\\\\").replace("'", "\\'")
        bucket_spec = f"CLUSTERED BY (hash) SORTED BY (hash) INTO {n_buckets} BUCKETS"
        self.spark.sql(
            f"CREATE TABLE {table} ({_RUN_SCHEMA}) USING parquet {bucket_spec} LOCATION '{location}'"
        )
        try:
            yield table
        finally:
            self.spark.sql(f"DROP TABLE {table}")


def remove_frequent_lines(
    docs: DataFrame,
    run_store: LineRunStore | None = None,
    n_batches: int = 4,
    delivery: str | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove each frequent line from all documents containing it except the one with the largest integer id.

    Lines are split on line feeds and compared after trimming whitespace and lowercasing A-Z. Returns `doc_id`,
    `n_lines`, `n_dropped` and the remaining `text` for each row. Null text counts as one empty line. Duplicate rows
    count as separate documents, rows tied for the largest id all keep the line, and null ids sort lowest.

    Reuse `run_store` across incremental loads to count lines across them. A line is then kept only in the
    first load that contained it. Give each load a unique `delivery` name to make reruns idempotent.
    """
    rows = _with_filtered_lines(
        docs, run_store, n_batches, delivery, id_column, text_column
    )
    return rows.select(field(id_column).alias("doc_id"), "n_lines", "n_dropped", "text")


def drop_frequent_lines(
    docs: DataFrame,
    run_store: LineRunStore | None = None,
    n_batches: int = 4,
    delivery: str | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Filter the text as `remove_frequent_lines` does, preserving all rows and columns. Null text stays null."""
    rows = _with_filtered_lines(
        docs, run_store, n_batches, delivery, id_column, text_column
    )
    return unwrap_struct(
        rows,
        **{
            text_column: when(col("n_dropped") > 0, col("text")).otherwise(
                field(text_column)
            )
        },
    )


def _with_filtered_lines(
    docs: DataFrame,
    run_store: LineRunStore | None,
    n_batches: int,
    delivery: str | None,
    id_column: str,
    text_column: str,
) -> DataFrame:
    require_positive(n_batches=n_batches)
    run_store = run_store or LineRunStore(
        docs.sparkSession, scratch_path(docs.sparkSession, "line-runs")
    )
    rows = Corpus.of(docs, id_column).rows
    lines = split(null_to_empty(field(text_column)), "\n")
    with workspace(docs.sparkSession) as materialize:
        hashes = _line_hashes(lines, run_store.min_chars).alias("hashes")
        hashed_docs = materialize(
            rows.select("row", field(id_column).alias("doc_id"), hashes)
        )
        run_store.add(_batch_by_descending_id(hashed_docs, n_batches), delivery)

        frequent = materialize(run_store.frequent())
        occurrences = hashed_docs.select(
            "row", "doc_id", posexplode("hashes").alias("place", "hash")
        )
        occurrences = occurrences.filter(col("hash").isNotNull()).withColumn(
            "hash", unhex("hash")
        )
        occurrences = materialize(
            build_key_prefilter(frequent.select("hash"))(occurrences)
        )
        # Recount occurrences: the store stops counting frequent lines, but the skew-aware join must identify hot keys.
        frequent = materialize(
            occurrences.groupBy("hash").count().join(frequent, "hash")
        )
        dropped = skew_aware_join(occurrences, frequent, "hash", "count", "row").filter(
            ~equal_null("doc_id", "keeper")
        )
        dropped = stage(
            dropped.groupBy("row").agg(collect_list("place").alias("dropped"))
        )

    dropped = broadcast_if_small(dropped, at_most=dropped.select(explode("dropped")))
    lines_struct = struct(
        lines.alias("lines"), coalesce("dropped", array()).alias("dropped")
    )
    joined = join_sparse_lookup(rows, dropped, "row", "left").select(
        "doc", inline(array(lines_struct))
    )
    retained_indices = array_except(sequence(lit(0), size("lines") - 1), "dropped")
    return joined.select(
        "doc",
        size("lines").cast("long").alias("n_lines"),
        size("dropped").cast("long").alias("n_dropped"),
        concat_ws(
            "\n", transform(retained_indices, lambda index: get("lines", index))
        ).alias("text"),
    )


def _line_hashes(lines: Column, min_chars: int) -> Column:
    """Return the 128-bit hash of each normalized line, or null for lines too short to deduplicate."""

    def hash_line(stripped: Column) -> Column:
        normalized = translate(stripped, string.ascii_uppercase, string.ascii_lowercase)
        return when(length(stripped) >= min_chars, md5(normalized))

    return transform(
        transform(lines, lambda line: btrim(line, lit(ASCII_WHITESPACE))), hash_line
    )


def _batch_by_descending_id(hashed_docs: DataFrame, n_batches: int) -> list[DataFrame]:
    """Split into roughly equal batches by descending id, so a line's first batch contains its largest document id."""
    boundaries = approx_percentile("doc_id", [i / n_batches for i in range(n_batches)])
    remaining, batches = hashed_docs, []
    for boundary in sorted(
        set(hashed_docs.agg(boundaries).first()[0] or []), reverse=True
    )[:-1]:
        batches.append(remaining.filter(col("doc_id") >= boundary))
        remaining = hashed_docs.filter(
            (col("doc_id") < boundary) | col("doc_id").isNull()
        )
    return [*batches, remaining]
