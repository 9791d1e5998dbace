"""A Parquet-backed table with one row per key and atomic upserts."""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from tuneloom.functions.columns import isin_integers
from tuneloom.operators.duplicates import deduplicate_keep_first
from tuneloom.operators.joins import build_key_prefilter
from tuneloom.runtime import files
from tuneloom.runtime.session import bucket_bytes
from tuneloom.sources.versions import Commit, VersionedOutput


class _Layer(NamedTuple):
    folder: str
    n_buckets: int
    n_folds: int


class KeyedTable:
    """A merge-on-read table that adds one layer per upsert and returns the latest row for each key.

    An upsert writes only its input rows, so its cost does not grow with the table. Whenever `fan_in` layers
    accumulate at the same compaction level, they are compacted into one, which keeps the number of layers
    logarithmic in the number of upserts. Large layers are partitioned by a hash of the first key column,
    so a lookup scans only the matching buckets. An interrupted upsert leaves the table unchanged.

    Tables with different names can share a path and be updated in one commit with `commit_changes_atomically`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        fan_in: int = 8,
        name: str = "rows",
    ):
        if fan_in < 2:
            raise ValueError(f"fan_in must be at least 2, not {fan_in}")
        self.spark = spark
        self.output = VersionedOutput(spark, path)
        self.schema = StructType.fromDDL(schema)
        self.keys = list(keys)
        self.fan_in = fan_in
        self.name = name

    def read(self, including: DataFrame | None = None) -> DataFrame:
        """Read the current rows. If `including` supplies the leading key columns, other keys may be pruned."""
        return self._merged(*self._state(self.output.latest()), including)

    def upsert(self, df: DataFrame) -> None:
        """Insert rows, replacing existing rows with the same key. Keys must be unique within `df`."""
        commit_changes_atomically(TableChange(self, df))

    def append(self, df: DataFrame) -> None:
        """Insert rows whose keys are all new. Reading an append-only table requires no shuffle."""
        commit_changes_atomically(TableChange(self, df, all_new=True))

    def _state(self, commit: Commit) -> tuple[list[_Layer], bool]:
        """Return the layers, oldest first, and whether keys may overlap across layers."""
        if commit.number and "tables" not in commit.notes:
            raise ValueError(
                f"{self.output.path} holds something other than keyed tables of this version"
            )
        layers, may_overlap = commit.notes.get("tables", {}).get(self.name, ([], False))
        return [_Layer(*layer) for layer in layers], may_overlap

    def _state_with(
        self, df: DataFrame, is_append: bool, base_commit: Commit
    ) -> tuple[list[_Layer], bool]:
        layers, may_overlap = self._state(base_commit)
        layers, may_overlap = [
            *layers,
            self._write(df, 0, base_commit),
        ], may_overlap or not is_append
        while [layer.n_folds for layer in layers[-self.fan_in :]] == [
            layers[-1].n_folds
        ] * self.fan_in:
            compacted_df = self._merged(layers[-self.fan_in :], may_overlap)
            layers[-self.fan_in :] = [
                self._write(compacted_df, layers[-1].n_folds + 1, base_commit)
            ]
        return layers, may_overlap

    def _write(
        self, df: DataFrame, compaction_level: int, base_commit: Commit
    ) -> _Layer:
        """Write a layer. Rows are staged first because their size on disk sets the bucket count, a power of two."""
        folder = self.output.new_folder(base_commit)
        with files.temporary_folder(self.spark, self.output.locate("")) as temp_dir:
            staging_path = f"{temp_dir}/draft"
            df.select(*self.schema.names).to(self.schema).write.parquet(staging_path)
            n_buckets = (
                1
                << (
                    files.folder_size(self.spark, staging_path)
                    // bucket_bytes(self.spark)
                ).bit_length()
            )
            if n_buckets == 1:
                files.move(self.spark, staging_path, self.output.locate(folder))
            else:
                staged_df = self.spark.read.schema(self.schema).parquet(staging_path)
                bucketed_df = staged_df.withColumn(
                    "key_bucket", self._bucket(n_buckets)
                ).hint("rebalance", "key_bucket")
                bucketed_df.write.partitionBy("key_bucket").parquet(
                    self.output.locate(folder)
                )
        return _Layer(folder, n_buckets, compaction_level)

    def _bucket(self, n_buckets: int) -> Column:
        return pmod(
            xxhash64(col(self.keys[0]).cast(self.schema[self.keys[0]].dataType)),
            n_buckets,
        )

    def _scan(
        self, folder: str, n_buckets: int, bucket_ids: list[int] | None = None
    ) -> DataFrame:
        if n_buckets == 1:
            return self.spark.read.schema(self.schema).parquet(
                self.output.locate(folder)
            )
        df = self.spark.read.schema(f"{self.schema.toDDL()}, key_bucket long").parquet(
            self.output.locate(folder)
        )
        if bucket_ids is not None:
            df = df.filter(
                isin_integers(
                    "key_bucket", {bucket % n_buckets for bucket in bucket_ids}
                )
            )
        return df.drop("key_bucket")

    def _merged(
        self,
        layers: Sequence[_Layer],
        may_overlap: bool,
        including: DataFrame | None = None,
    ) -> DataFrame:
        if not layers:
            null_columns = [
                lit(None).cast(field.dataType).alias(field.name)
                for field in self.schema
            ]
            return self.spark.range(1).select(*null_columns).filter(lit(False))
        bucket_ids, max_buckets = None, max(layer.n_buckets for layer in layers)
        if including is not None and max_buckets > 1:
            bucket_ids = [
                row[0]
                for row in including.select(self._bucket(max_buckets))
                .distinct()
                .collect()
            ]
        layer_dfs = [
            self._scan(layer.folder, layer.n_buckets, bucket_ids) for layer in layers
        ]
        if including is not None:
            lookup_keys_df = including.to(
                StructType([self.schema[name] for name in including.columns])
            )
            layer_dfs = list(map(build_key_prefilter(lookup_keys_df), layer_dfs))

        base_df, *delta_dfs = layer_dfs
        if not may_overlap or not delta_dfs:
            return reduce(DataFrame.union, layer_dfs)
        updates_df = reduce(
            DataFrame.union,
            [df.withColumn("_age", lit(age)) for age, df in enumerate(delta_dfs[::-1])],
        )
        latest_df = (
            deduplicate_keep_first(updates_df, self.keys, "_age")
            if len(delta_dfs) > 1
            else updates_df
        )
        # The base layer usually holds most of the table. The anti join avoids shuffling it while the deltas are small.
        updated_keys_df = updates_df.select(
            *[col(key).alias(f"_later_{key}") for key in self.keys]
        )
        join_condition = [
            col(key).eqNullSafe(col(f"_later_{key}")) for key in self.keys
        ]
        return base_df.join(updated_keys_df, join_condition, "anti").union(
            latest_df.drop("_age")
        )


class TableChange(NamedTuple):
    """An upsert of `rows` into `table`, or an append if `all_new` declares that every key is new."""

    table: KeyedTable
    rows: DataFrame
    all_new: bool = False


def commit_changes_atomically(*changes: TableChange) -> None:
    """Update distinct tables that share a path in one commit, so readers see all of the changes or none."""
    output = changes[0].table.output
    if len(
        {table.name for table, *_ in changes if table.output.path == output.path}
    ) < len(changes):
        raise ValueError("the tables must share their path and differ in name")
    base_commit = output.latest()
    updated_states = {
        table.name: table._state_with(df, is_append, base_commit)
        for table, df, is_append in changes
    }
    states = base_commit.notes.get("tables", {}) | updated_states
    output.commit(
        base_commit,
        [folder for layers, _ in states.values() for folder, *_ in layers],
        tables=states,
    )
