"""From raw documents to training shards: filter, deduplicate, decontaminate, mix and shard.

Each stage takes ``(spark, docs, sf_dir)``, where `sf_dir` is the input table directory, and processes the full
output of the previous stage. The first stage drops null and empty texts, and the second removes duplicate rows.
Null ids and sources are allowed, extra columns are passed through, and empty input produces empty output.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tuneloom.llm.decontamination import drop_contaminated
from tuneloom.llm.jaccard import drop_near_duplicates
from tuneloom.llm.mixing import mix_sources
from tuneloom.llm.quality import drop_low_quality
from tuneloom.llm.queries import read_corpus_table
from tuneloom.llm.sharding import assign_shards
from tuneloom.llm.workspace import workspace
from tuneloom.runtime.scratch import stage
from tuneloom.runtime.session import build_session
from tuneloom.sources.parquet import write_parquet
from tuneloom.sources.versions import publish


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short or repetitive documents, and all documents from sources that mostly fail the quality rules."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each group of exact and near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with the benchmark."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target size by repeating, keeping, truncating or dropping documents.

    Repeated documents keep their id. `n_chars` is recomputed for every row, since a text may have been truncated.
    """
    return mix_sources(docs).withColumn("n_chars", length("text").cast("long"))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign rows to size-bounded shards, with the shard number in the `shard` column."""
    return assign_shards(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing intermediate results as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *upstream_stages, final_stage = (stage_fn for _, stage_fn in STAGES)
    with workspace(spark) as materialize:
        for stage_fn in upstream_stages:
            # Only the final stage's input has to outlive the workspace.
            docs = (stage if stage_fn is upstream_stages[-1] else materialize)(
                stage_fn(spark, docs, sf_dir)
            )
    return final_stage(spark, docs, sf_dir)


def main(argv: list[str] | None = None) -> None:
    parser = ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "--data",
        required=True,
        help="the folder with documents.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "--output",
        required=True,
        help="gets a subfolder per shard; a rerun replaces them",
    )
    args = parser.parse_args(argv)
    shards_df = run(SparkSession.getActiveSession() or build_session(), args.data)
    print(
        publish(
            shards_df,
            args.output,
            lambda df, path: write_parquet(df, path, partition_by="shard"),
        )
    )


if __name__ == "__main__":
    main()
