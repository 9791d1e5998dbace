"""Queries that run each corpus operator with production settings on the full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    length,
    lit,
    octet_length,
    sha2,
    size,
    zeroifnull,
)

from tuneloom.llm import warc
from tuneloom.llm.classifier import (
    THRESHOLD,
    is_held_out,
    score_documents,
    train_classifier,
    with_labels,
)
from tuneloom.llm.decontamination import benchmark_overlap
from tuneloom.llm.html import extract_main_text
from tuneloom.llm.infilling import fill_in_middle, restore_text
from tuneloom.llm.jaccard import near_duplicate_groups
from tuneloom.llm.lines import remove_frequent_lines
from tuneloom.llm.mixing import plan_mixture
from tuneloom.llm.quality import evaluate_quality
from tuneloom.llm.repeats import MIN_REPEAT_WORDS, remove_repeats
from tuneloom.llm.search import SearchIndex
from tuneloom.llm.secrets import RandomnessModel, labelled_samples
from tuneloom.llm.sharding import read_shard_directory, write_shards
from tuneloom.operators.joins import broadcast_if_small
from tuneloom.runtime.scratch import scratch_path
from tuneloom.sources.parquet import repartition_if_needed
from tuneloom.sources.tables import table_path


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return repartition_if_needed(spark.read.parquet(table_path(data_dir, name)))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to shards and return each document's shard assignment, read back from the output."""
    path = scratch_path(spark, "shards")
    sharded_docs = write_shards(read_corpus_table(spark, data_dir, "documents"), path)
    sizes = sharded_docs.select(
        "doc_id",
        zeroifnull(octet_length("text")).cast("long").alias("n_bytes"),
        "shard",
    )
    assignments = sizes.join(
        broadcast_if_small(read_shard_directory(spark, path)), "shard"
    )
    return assignments.select("doc_id", "n_bytes", "shard", "depth", "shard_bytes")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all pages in a content-addressed archive, export them to WARC files and describe the exported records."""
    archive_path = scratch_path(spark, "archive")
    export_path = scratch_path(spark, "warc")
    warc.store_records(
        warc.page_records(read_corpus_table(spark, data_dir, "pages")), archive_path
    )
    warc.write_warc(warc.restore_records(spark, archive_path), export_path)
    return warc.describe_records(warc.read_warc(spark, export_path))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's 13-gram overlap with the benchmark and summarize the matching items."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return benchmark_overlap(docs, benchmark).select(
        "doc_id",
        "n_words",
        size("hit_words").cast("long").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all duplicate substrings of at least 400 bytes and return removal statistics per document.

    `n_repeated_words` additionally counts words in repeated passages of over 50 words, regardless of byte length.
    `has_repeats` indicates whether either kind of repeat was found.
    """

    def sum_span_lengths(spans_column: str) -> Column:
        return aggregate(
            spans_column,
            lit(0).cast("long"),
            lambda acc, span: acc + span["end"] - span["start"],
        )

    return remove_repeats(
        read_corpus_table(spark, data_dir, "documents"), min_words=MIN_REPEAT_WORDS
    ).select(
        "doc_id",
        "n_bytes",
        sum_span_lengths("spans").alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        sum_span_lengths("word_spans").alias("n_repeated_words"),
        (size("spans") + size("word_spans") > 0).alias("has_repeats"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it and its source pass the quality rules."""
    return evaluate_quality(read_corpus_table(spark, data_dir, "documents"))


def frequent_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate long lines shared by at least three documents and return removal statistics per document."""
    deduplicated = remove_frequent_lines(
        read_corpus_table(spark, data_dir, "documents")
    )
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing boilerplate."""
    pages = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using an 80% Jaccard similarity threshold on five-word shingles."""
    return near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a mixture 1.5 times the size of the corpus."""
    return plan_mixture(read_corpus_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, using a classifier trained with a 20% holdout."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = train_classifier(
        with_labels(docs, labels.filter(~is_held_out("doc_id")), "quality")
    )
    predicted = (col("score") >= THRESHOLD).cast("int").alias("predicted")
    return score_documents(docs, model).select(
        "doc_id", is_held_out("doc_id").alias("held_out"), "score", predicted
    )


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten documents by BM25 for each benchmark item, to trace the sources of the benchmark text."""
    index = SearchIndex.build(
        read_corpus_table(spark, data_dir, "documents"), scratch_path(spark, "index")
    )
    return index.search(read_corpus_table(spark, data_dir, "benchmark"))


def infilled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe each document's fill-in-the-middle transformation, with checksums to verify a lossless round trip."""
    return fill_in_middle(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        sha2("text", 256).alias("output_sha256"),
        sha2(restore_text("text"), 256).alias("restored_sha256"),
    )
