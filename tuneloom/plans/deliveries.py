"""Incrementally upsert deliveries of raw pairs into the prepared table.

Merges are idempotent: a row is identified by its `row_id`, question and answer, and is counted once regardless of
how often or in which file it arrives. Touching, renaming, re-uploading, re-encoding or splitting a file therefore
has no effect, and a file with appended rows contributes only the new ones.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    date_format,
    least,
    lit,
    timestamp_micros,
    trunc,
    unix_micros,
    when,
    xxhash64,
    zeroifnull,
)

from tuneloom.defaults import SHORT_ANSWER_WORDS
from tuneloom.functions.paths import source_file_path
from tuneloom.functions.periods import to_utc_date
from tuneloom.functions.text import clean_text, word_count
from tuneloom.operators.cleaning import drop_incomplete
from tuneloom.operators.clipping import clip_lengths
from tuneloom.operators.duplicates import deduplicate_keep_first
from tuneloom.runtime import files
from tuneloom.runtime.scratch import get_session_folder, stage
from tuneloom.sources.keyed_table import (
    TableChange,
    KeyedTable,
    commit_changes_atomically,
)
from tuneloom.sources.versions import list_file_signatures
from tuneloom.validation import require_columns, require_paths, require_positive

_PAIRS_SCHEMA = (
    "question string, row_id bigint, answer string, a_len bigint, n_seen bigint"
)
_SEEN_ROWS_SCHEMA = "row_id bigint, digest bigint"
_DELIVERIES_SCHEMA = "stamp bigint, name string, n_new_rows bigint"


class PreparedTable:
    """A table keyed by exact question, holding its first complete row (cleaned) and its occurrence count.

    Two narrow state tables are updated in the same commits. One holds the digests of all ingested rows and makes
    merges idempotent; the other lists the applied deliveries and only serves to avoid re-reading them.
    """

    def __init__(self, spark: SparkSession, path: str):
        require_paths(path=path)
        self.spark = spark
        self.table = KeyedTable(spark, path, _PAIRS_SCHEMA, ["question"])
        self._seen = KeyedTable(
            spark, path, _SEEN_ROWS_SCHEMA, ["row_id", "digest"], name="seen"
        )
        self._applied = KeyedTable(
            spark, path, _DELIVERIES_SCHEMA, ["stamp"], name="deliveries"
        )

    def merge(self, name: str, delivery: DataFrame, revision: int = 0) -> bool:
        """Merge a delivery of raw pairs and return whether it contained any new rows.

        The delivery is skipped without being read if this `name` and `revision` were already merged. Earlier
        deliveries are not re-read, and the resulting table does not depend on delivery order.
        """
        signature = xxhash64(lit(name), lit(revision).cast("long"))
        manifest = self.spark.range(1, numPartitions=1).select(
            signature.alias("stamp"), lit(name).alias("name")
        )
        is_new = self._applied.read().filter(col("stamp") == signature).isEmpty()
        return is_new and self._merge(manifest, delivery, lit(name)) > 0

    def merge_files(self, path: str, files_per_commit: int = 10_000) -> int:
        """Merge each Parquet file at `path` as a delivery and return the number of files that contained new rows.

        Files already merged with the same name, size and modification time are not opened. The rest must have the
        same columns and are committed in batches of `files_per_commit`, so an interruption loses at most one batch.
        """
        require_positive(files_per_commit=files_per_commit)
        listing = stage(
            list_file_signatures(self.spark, path).withColumnRenamed("path", "name")
        )
        n_with_new_rows = 0
        while True:
            pending = listing.join(self._applied.read(), "stamp", "anti")
            manifest = stage(pending.orderBy("name").limit(files_per_commit))
            if not (paths := [row.name for row in manifest.collect()]):
                return n_with_new_rows
            df = self.spark.read.parquet(*map(_escape_glob, paths))
            n_with_new_rows += self._merge(manifest, df, source_file_path())

    def merge_by_month(self, raw: DataFrame) -> None:
        """Merge each UTC calendar month of `collected_at` as one delivery, in chronological order.

        A month with late-arriving rows since its last merge is treated as a new revision.
        """
        micros = unix_micros("collected_at")
        id_checksum = bit_xor(xxhash64("row_id"))
        months = (
            raw.filter(col("collected_at").isNotNull())
            .groupBy(trunc(to_utc_date("collected_at"), "month").alias("month"))
            .agg(
                F.min(micros).alias("first"),
                F.max(micros).alias("last"),
                id_checksum.alias("ids"),
            )
            .select("first", "last", date_format("month", "yyyy-MM"), "ids")
        )
        for min_micros, max_micros, month, revision in sorted(months.collect()):
            time_range = timestamp_micros(lit(min_micros)), timestamp_micros(
                lit(max_micros)
            )
            self.merge(
                month, raw.filter(col("collected_at").between(*time_range)), revision
            )

    def read(self) -> DataFrame:
        """Return the table with a `passes` flag marking the rows that the main recipe would retain.

        The IQR fences shift with every delivery, so they are computed from the stored lengths at read time.
        """
        clipped = clip_lengths(self.table.read(), ["a_len"])
        return clipped.withColumn("passes", col("a_len") > SHORT_ANSWER_WORDS)

    def deliveries(self) -> DataFrame:
        """Return the `name` of each applied delivery or file, with its count of unseen rows in `n_new_rows`."""
        return self._applied.read().drop("stamp")

    def _merge(self, manifest: DataFrame, df: DataFrame, delivery_name: Column) -> int:
        """Apply the deliveries listed in `manifest` and return how many contained new rows.

        `delivery_name` identifies the delivery that each row of `df` belongs to.
        """
        complete = drop_incomplete(require_columns(df, "row_id", "question", "answer"))
        text_columns = [col(name).cast("string") for name in ("question", "answer")]
        batch = complete.select(
            col("row_id").cast("long"), *text_columns, delivery_name.alias("name")
        )
        batch = batch.withColumn("digest", xxhash64("question", "answer"))
        with files.temporary_folder(self.spark, get_session_folder(self.spark)) as tmp:
            seen = self._seen.read(including=batch.select("row_id"))
            new = stage(
                deduplicate_keep_first(batch, self._seen.keys, "name").join(
                    seen, self._seen.keys, "anti"
                ),
                tmp,
            )
            new_row_counts = new.groupBy("name").agg(count("*").alias("n_new_rows"))
            entries = manifest.unionByName(
                new_row_counts, allowMissingColumns=True
            ).groupBy("name")
            entries = entries.agg(
                F.max("stamp").alias("stamp"),
                zeroifnull(F.sum("n_new_rows")).alias("n_new_rows"),
            )
            commit_changes_atomically(
                TableChange(self.table, self._updated(new)),
                TableChange(self._seen, new, all_new=True),
                TableChange(self._applied, entries, all_new=True),
            )
            return new_row_counts.count()

    def _updated(self, df: DataFrame) -> DataFrame:
        """Merge the new rows in `df` with the existing rows for the same questions and return the rows to upsert."""
        incoming = deduplicate_keep_first(
            df.select("question", "row_id", "answer"), n_seen=count("*")
        ).alias("new")
        existing = self.table.read(including=df.select("question")).alias("old")
        keep_existing = col("old.row_id") <= col("new.row_id")
        merged = incoming.join(existing.hint("merge"), "question", "left").select(
            "question",
            least("old.row_id", "new.row_id").alias("row_id"),
            when(keep_existing, col("old.answer"))
            .otherwise(clean_text(col("new.answer")))
            .alias("answer"),
            (zeroifnull("old.n_seen") + col("new.n_seen")).alias("n_seen"),
        )
        return merged.withColumn("a_len", word_count("answer"))


def _escape_glob(path: str) -> str:
    """Escape glob metacharacters, because Spark readers treat every path as a glob pattern."""
    return "".join(
        f"\\{character}" if character in "{}[]*?\\" else character for character in path
    )
