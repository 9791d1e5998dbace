"""Build a reusable search index and run batch queries against it.

Texts are never shuffled and there are no posting lists, so a term that appears in every document costs no more
than a rare one. Queries are broadcast to the index partitions, and each task returns only its local top-k results.

Documents without terms are excluded from the index and corpus statistics. Duplicate rows are separate documents
and may each be returned. A Python worker needs enough memory for about twenty times the size of the largest text.
"""

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc,
    isnull,
    monotonically_increasing_id,
    pmod,
    row_number,
    xxhash64,
)

from tuneloom.functions.columns import column
from tuneloom.llm.arrays import (
    binary_array,
    chunk_by_size,
    find_run_offsets,
    get_text_buffers,
    chunk_texts,
)
from tuneloom.llm.search.ranking import TopKCollector
from tuneloom.llm.search.scoring import Bm25, TermVectors, idf_weight
from tuneloom.llm.search.sketches import Sketching
from tuneloom.llm.workspace import workspace
from tuneloom.operators.joins import (
    broadcast_if_small,
    skew_aware_join,
    build_key_prefilter,
)
from tuneloom.runtime import files
from tuneloom.runtime.scratch import ship_package, stage
from tuneloom.sources.versions import VersionedOutput
from tuneloom.validation import require_positive

_COUNT_CHUNK_BYTES = 8 << 20
_SKETCH_CHUNK_BYTES = 1 << 20
# Each task holds a matrix of a block's terms or queries by a chunk of documents. These limit both dimensions.
_BOUND_BATCH_CELLS = 8 << 20
_BOUND_BATCH_DOCS = 1024
_MIN_QUERY_TERMS = 32
# Number of groups for the partial top-k merge of each query's results, before the final merge in a single task.
_MERGE_GROUPS = 256


@dataclass(frozen=True)
class SearchIndex:
    """A search index stored at `path`, covering `n_docs` documents with `n_terms` term occurrences in total.

    The ``documents`` table stores each document's id, sketch, sorted terms and term impacts. The ``terms`` table
    stores each term's document frequency.
    """

    spark: SparkSession
    path: str
    n_docs: int
    n_terms: int
    sketching: Sketching

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        path: str,
        bm25: Bm25 = Bm25(),
        sketching: Sketching = Sketching(),
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> "SearchIndex":
        """Index all rows in two passes and publish the result, replacing any existing index at `path`."""
        spark = docs.sparkSession
        texts = docs.select(column(id_column), column(text_column)).toDF(
            "doc_id", "text"
        )
        ship_package(spark)

        def write_index(output_dir: str) -> None:
            partial_counts = texts.select("text").mapInArrow(
                _count_terms, "term long, n_holders long, n_uses long"
            )
            term_stats = partial_counts.groupBy("term").agg(
                *[F.sum(name).alias(name) for name in ("n_holders", "n_uses")]
            )
            term_stats.write.parquet(f"{output_dir}/terms")
            _, n_docs, n_terms = spark.read.parquet(f"{output_dir}/terms").filter(
                isnull("term")
            ).first() or (None, 0, 0)

            build_rows = partial(
                _build_index_rows,
                bm25=bm25,
                sketching=sketching,
                n_docs=n_docs,
                n_terms=n_terms,
            )
            schema = f"doc_id {dict(texts.dtypes)['doc_id']}, sketch binary, terms binary, impacts binary"
            texts.mapInArrow(build_rows, schema).write.parquet(
                f"{output_dir}/documents", compression="zstd"
            )
            metadata = {
                "n_docs": n_docs,
                "n_terms": n_terms,
                "bm25": asdict(bm25),
                "sketching": asdict(sketching),
            }
            files.create_file(
                spark, f"{output_dir}/index.json", json.dumps(metadata).encode()
            )

        with workspace(spark):
            return cls.open(spark, VersionedOutput(spark, path).publish(write_index))

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "SearchIndex":
        metadata = json.loads(files.read_bytes(spark, f"{path}/index.json"))
        return cls(
            spark,
            path,
            metadata["n_docs"],
            metadata["n_terms"],
            Sketching(**metadata["sketching"]),
        )

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        block_terms: int = 1 << 16,
        id_column: str = "item_id",
        text_column: str = "text",
    ) -> DataFrame:
        """Return each query's top `k` documents scoring above 0, as `item_id`, 1-based `rank`, `doc_id` and `score`.

        Terms are weighted by their frequency in the query. Ties are broken by ascending document id, nulls last.
        Each row of `queries` is searched independently, regardless of its id. Queries with no indexed terms return
        no rows.

        Queries are broadcast in blocks of about `block_terms` terms, and each block requires a full index scan.
        The block size does not affect the result.
        """
        require_positive(k=k, block_terms=block_terms)
        ship_package(self.spark)
        with workspace(self.spark) as materialize:
            queries_with_ids = queries.select(
                monotonically_increasing_id(), column(id_column), column(text_column)
            )
            items = materialize(queries_with_ids.toDF("query", "item_id", "text"))
            query_terms = materialize(
                items.drop("item_id").mapInArrow(
                    _explode_query_terms, "query long, term long, repeats long"
                )
            )
            weighted_terms = skew_aware_join(
                query_terms,
                materialize(self._weights(query_terms)),
                "term",
                "n_askers",
                "query",
            )
            weighted_terms = materialize(
                weighted_terms.select(
                    "query", "term", (col("repeats") * col("weight")).alias("weight")
                )
            )

            n_blocks = (
                max(weighted_terms.count(), _MIN_QUERY_TERMS * items.count())
                // block_terms
                + 1
            )
            blocks = (
                weighted_terms.filter(pmod(xxhash64("query"), n_blocks) == block_id)
                for block_id in range(n_blocks)
            )
            hits = reduce(
                DataFrame.union, [materialize(self._best(block, k)) for block in blocks]
            )
            results = hits.join(
                broadcast_if_small(items.select("query", "item_id")), "query"
            )
            return stage(results.select("item_id", "rank", "doc_id", "score"))

    def _weights(self, query_terms: DataFrame) -> DataFrame:
        """Return the IDF `weight` and query count of each query term with a positive weight."""
        term_stats = build_key_prefilter(query_terms.select("term"))(
            self.spark.read.parquet(f"{self.path}/terms")
        )
        weights = term_stats.select(
            "term", idf_weight(col("n_holders"), self.n_docs).alias("weight")
        )
        return weights.filter("weight > 0").join(
            query_terms.groupBy("term").agg(count("*").alias("n_askers")), "term"
        )

    def _best(self, block: DataFrame, k: int) -> DataFrame:
        query_terms = block.toArrow().sort_by(
            [("query", "ascending"), ("term", "ascending")]
        )
        query_ids, terms, weights = (
            values.to_numpy() for values in query_terms.columns
        )
        offsets = find_run_offsets(query_ids)
        sketching = self.sketching
        broadcast_queries = self.spark.sparkContext.broadcast(
            (query_ids[offsets[:-1]], TermVectors(terms, weights, offsets))
        )

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            distinct_query_ids, query_vectors = broadcast_queries.value
            collector = TopKCollector(query_vectors, k, sketching)
            for batch in batches:
                cell_counts = np.maximum(
                    np.diff(get_text_buffers(batch["sketch"])[1]),
                    _BOUND_BATCH_CELLS // _BOUND_BATCH_DOCS,
                )
                for chunk in chunk_by_size(cell_counts, _BOUND_BATCH_CELLS):
                    collector.consider(batch[chunk])
            if (top_k := collector.table) is not None:
                yield from top_k.set_column(
                    0, "query", pa.array(distinct_query_ids).take(top_k["query"])
                ).to_batches()

        docs = self.spark.read.parquet(f"{self.path}/documents")
        hits = docs.mapInArrow(
            search_partition,
            f"query long, doc_id {dict(docs.dtypes)['doc_id']}, score long",
        )
        salted_hits = hits.withColumn("group", pmod(xxhash64("doc_id"), _MERGE_GROUPS))
        return _top_k_per_group(
            _top_k_per_group(salted_hits, k, "query", "group"), k, "query"
        ).drop("group")


def _top_k_per_group(hits: DataFrame, k: int, *group_columns: str) -> DataFrame:
    rank_window = Window.partitionBy(*group_columns).orderBy(
        desc("score"), asc_nulls_last("doc_id")
    )
    return hits.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= k
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each term's document frequency and occurrence count per chunk. A null term marks the chunk's totals."""
    for _, counts in _iter_term_vectors(batches, _COUNT_CHUNK_BYTES):
        counts_by_term = pa.table({"term": counts.terms, "n": counts.values}).group_by(
            "term", use_threads=False
        )
        term_stats = counts_by_term.aggregate(
            [("n", "count"), ("n", "sum")]
        ).rename_columns(["term", "n_holders", "n_uses"])
        yield from term_stats.to_batches()
        yield pa.record_batch(
            [[None], [np.count_nonzero(counts.sizes)], [counts.values.sum()]],
            term_stats.schema,
        )


def _build_index_rows(
    batches: Iterator[pa.RecordBatch],
    bm25: Bm25,
    sketching: Sketching,
    n_docs: int,
    n_terms: int,
) -> Iterator[pa.RecordBatch]:
    for docs, counts in _iter_term_vectors(batches, _SKETCH_CHUNK_BYTES):
        impacts = bm25.impacts(counts, n_docs, n_terms)
        columns = {
            "doc_id": docs["doc_id"],
            "sketch": binary_array(*sketching.fold(impacts)),
            "terms": binary_array(impacts.terms.astype("<i8"), impacts.offsets),
            "impacts": binary_array(impacts.values.astype("<i4"), impacts.offsets),
        }
        yield pa.record_batch(columns).filter(impacts.sizes > 0)


def _explode_query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for items, counts in _iter_term_vectors(batches, _SKETCH_CHUNK_BYTES):
        query_ids = np.repeat(items["query"].to_numpy(), counts.sizes)
        yield pa.record_batch(
            {"query": query_ids, "term": counts.terms, "repeats": counts.values}
        )


def _iter_term_vectors(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int
) -> Iterator[tuple[pa.RecordBatch, TermVectors]]:
    for rows in (
        batch[chunk]
        for batch in batches
        for chunk in chunk_texts(batch["text"], chunk_bytes)
    ):
        yield rows, TermVectors.counted(rows["text"])
