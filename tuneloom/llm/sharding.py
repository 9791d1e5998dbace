"""Size-bounded sharding using extendible hashing (Fagin et al., 1979).

A bucket holds the documents whose hashed id starts with its prefix bits. A bucket is split on the next bit only
when it exceeds the byte limit, so as a corpus grows, every shard that still fits keeps its id and its documents.
A shard id is a leading 1 followed by the prefix: the root is 1, and shard `n` splits into `2n` and `2n + 1`.

Document size is the UTF-8 byte length of the text, or 0 for null. A document that exceeds the limit gets its own
shard. Rows with the same id (including null) are co-located unless their total size exceeds the limit, in which
case they are salted by text and duplicate index. Shard assignment is independent of input partitioning.

If `max_bytes` is omitted, `default_shard_bytes` derives it from the corpus size. Set it explicitly to keep shard
assignments stable as a corpus grows beyond a terabyte.
"""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    octet_length,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
    zeroifnull,
)

from tuneloom.functions.columns import column
from tuneloom.llm.corpus import wrap_in_struct, field, unwrap_struct
from tuneloom.llm.workspace import Materializer, workspace
from tuneloom.operators.joins import broadcast_if_small
from tuneloom.operators.ordering import with_position
from tuneloom.runtime import files
from tuneloom.runtime.scratch import stage
from tuneloom.validation import require_positive

SHARD_BYTES = 16 << 20

_LARGEST_DEFAULT_BYTES = 1 << 30
_MANY_SHARDS = 1 << 16
_HASH_BITS = 62
# One pass computes the size of every prefix up to this many bits past the depth at which an even split would fit.
_SPARE_BITS = 3


class _ShardingResult(NamedTuple):
    """Sharded rows and their directory. `spread_ids` holds the `hash` of each salted id, or is None if none were."""

    rows: DataFrame
    directory: DataFrame
    spread_ids: DataFrame | None


def default_shard_bytes(corpus_bytes: int) -> int:
    """Return 16 MiB for up to 1 TiB of text, then double with corpus size up to 1 GiB to limit the file count."""
    doublings = (max(corpus_bytes - 1, 0) // (SHARD_BYTES * _MANY_SHARDS)).bit_length()
    return min(SHARD_BYTES << doublings, _LARGEST_DEFAULT_BYTES)


def assign_shards(
    docs: DataFrame,
    max_bytes: int | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add or replace the `shard` column. Each shard's rows are contiguous within one partition."""
    return _build_shards(docs, max_bytes, id_column, text_column).rows


def write_shards(
    docs: DataFrame,
    path: str,
    max_bytes: int | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Write one Parquet file per shard and the shard directory to a new folder, and return a scan of the shards."""
    rows, directory, skewed_ids = _build_shards(docs, max_bytes, id_column, text_column)
    rows.write.partitionBy("shard").parquet(path)
    if skewed_ids is not None:
        skewed_ids.write.parquet(f"{path}/_directory/spread_ids")
    directory.write.parquet(f"{path}/_directory/buckets")
    return docs.sparkSession.read.schema(rows.schema).parquet(path)


def read_shard_directory(spark: SparkSession, path: str) -> DataFrame:
    """Read the `shard`, `depth` and `shard_bytes` of each non-empty bucket."""
    return spark.read.parquet(f"{path}/_directory/buckets")


def find_document(
    spark: SparkSession, path: str, doc_id: object, id_column: str = "doc_id"
) -> DataFrame:
    """Look up rows by id, using the directory to prune to one shard. Salted ids require scanning all shards."""
    id_hash = _hash_key(lit(doc_id))
    skew_path = f"{path}/_directory/spread_ids"
    rows = spark.read.parquet(path).filter(column(id_column).eqNullSafe(doc_id))
    if (
        files.exists(spark, skew_path)
        and not spark.read.parquet(skew_path).filter(col("hash") == id_hash).isEmpty()
    ):
        return rows
    matching_buckets = read_shard_directory(spark, path).filter(
        col("shard") == _bucket(id_hash, col("depth"))
    )
    return rows.filter(
        col("shard").isin([row.shard for row in matching_buckets.collect()])
    )


def _build_shards(
    docs: DataFrame, max_bytes: int | None, id_column: str, text_column: str
) -> _ShardingResult:
    if max_bytes is not None:
        require_positive(max_bytes=max_bytes)
    n_bytes = F.sum(zeroifnull(octet_length(field(text_column)))).alias("n_bytes")
    rows = wrap_in_struct(docs).withColumn("hash", _hash_key(field(id_column)))
    skewed_ids = None
    with workspace(docs.sparkSession) as store:
        keys = store(rows.groupBy("hash").agg(n_bytes, count("*").alias("n_rows")))
        corpus_bytes = keys.agg(F.sum("n_bytes")).first()[0] or 0
        max_bytes = max_bytes or default_shard_bytes(corpus_bytes)
        is_skewed = (col("n_bytes") > max_bytes) & (col("n_rows") > 1)
        if not keys.filter(is_skewed).isEmpty():
            skewed_ids = stage(keys.filter(is_skewed).select("hash"))
            skew_lookup = broadcast_if_small(skewed_ids)
            salted_rows = stage(
                _with_unique_hashes(
                    rows.join(skew_lookup, "hash", "semi"), text_column, store
                )
            )
            rows = rows.join(skew_lookup, "hash", "anti").unionByName(salted_rows)
            keys = (
                keys.filter(~is_skewed)
                .drop("n_rows")
                .union(store(salted_rows.groupBy("hash").agg(n_bytes)))
            )
        directory = stage(
            _split_oversized_buckets(keys, corpus_bytes, max_bytes, store)
        )

    # The join key is the hash prefix at the minimum bucket depth, so the join's shuffle also co-locates each shard.
    min_depth = directory.agg(F.min("depth")).first()[0] or 0
    slots = directory.groupBy(
        _shift_right("shard", col("depth") - min_depth).alias("slot")
    )
    slots = slots.agg(collect_list(struct("shard", "depth")).alias("buckets"))
    rows = rows.withColumn("slot", _bucket("hash", lit(min_depth))).repartition("slot")
    matching_bucket = F.filter(
        "buckets", lambda bucket: bucket["shard"] == _bucket("hash", bucket["depth"])
    )[0]
    sharded_rows = unwrap_struct(
        rows.join(slots.hint("shuffle_hash"), "slot"), shard=matching_bucket["shard"]
    )
    return _ShardingResult(
        sharded_rows.sortWithinPartitions("shard"), directory, skewed_ids
    )


def _with_unique_hashes(
    rows: DataFrame, text_column: str, store: Materializer
) -> DataFrame:
    """Assign each row a unique hash. Duplicate texts are numbered using their other columns as a tiebreaker."""
    keys = {
        "text_hash": xxhash64("hash", field(text_column)),
        "row_hash": xxhash64(col("doc").cast("string")),
        "serial": monotonically_increasing_id(),
    }
    rows = store(rows.withColumns(keys))
    positions = with_position(
        rows.select(*keys), ["text_hash"], ["row_hash", "serial"]
    ).select("serial", "position")
    salted_key = concat_ws(" copy ", "text_hash", "position")
    return rows.join(positions, "serial").select(
        "doc", _hash_key(salted_key).alias("hash")
    )


def _split_oversized_buckets(
    keys: DataFrame, corpus_bytes: int, max_bytes: int, store: Materializer
) -> DataFrame:
    """Split buckets iteratively and return the leaves. Each pass processes only keys in still-oversized buckets."""
    is_oversized = (col("shard_bytes") > max_bytes) & (col("n_keys") > 1)
    peak_size = corpus_bytes
    min_depth = 0
    buckets = []
    while peak_size is not None:
        # Later passes isolate individual large documents, which takes more bits than their size suggests.
        max_depth = min(
            min_depth
            + (peak_size // max_bytes).bit_length()
            + _SPARE_BITS * 4 ** len(buckets),
            _HASH_BITS,
        )
        cells = keys.groupBy(_bucket("hash", lit(max_depth)).alias("cell"))
        cells = cells.agg(F.sum("n_bytes").alias("n_bytes"), count("*").alias("n_keys"))
        prefixes = store(
            cells.withColumn("depth", explode(sequence(lit(min_depth), lit(max_depth))))
            .groupBy(
                _shift_right("cell", max_depth - col("depth")).alias("shard"), "depth"
            )
            .agg(F.sum("n_bytes").alias("shard_bytes"), F.sum("n_keys").alias("n_keys"))
        )
        parents = prefixes.filter(is_oversized).select(col("shard").alias("parent"))
        candidates = prefixes.filter(~is_oversized).join(
            parents, shiftright("shard", 1) == col("parent"), "left"
        )
        buckets.append(
            candidates.filter(col("parent").isNotNull() | (col("depth") == 0))
        )

        pending = prefixes.filter(is_oversized & (col("depth") == max_depth))
        peak_size = pending.agg(F.max("shard_bytes")).first()[0]
        min_depth = max_depth
        keys = keys.join(
            pending.select("shard"),
            _bucket("hash", lit(max_depth)) == col("shard"),
            "semi",
        )
    return reduce(DataFrame.union, buckets).select("shard", "depth", "shard_bytes")


def _hash_key(key: Column) -> Column:
    """Hash the key and prepend a 1 bit. Keys are cast to string so an id's integer type does not affect its hash."""
    return shiftrightunsigned(xxhash64(key.cast("string")), 64 - _HASH_BITS) + (
        1 << _HASH_BITS
    )


def _bucket(key_hash: Column | str, depth: Column) -> Column:
    return _shift_right(key_hash, _HASH_BITS - depth)


def _shift_right(value: Column | str, bits: Column) -> Column:
    return call_function("shiftright", value, bits)
