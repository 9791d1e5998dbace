"""Find groups and pairs of near-duplicate documents.

A-Z are lower-cased, and words are split on whitespace. A document's set contains its distinct shingles, or its
whole word sequence if that is shorter than one shingle. A null or wordless text has the empty set, which
matches nothing. Repeated rows are duplicates of each other, but a shared id alone does not make a match.
A Python worker needs memory for about twenty times the size of a single text.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct, when

from tuneloom.llm.corpus import Corpus
from tuneloom.llm.jaccard.components import connected_components
from tuneloom.llm.jaccard.links import find_similar_pairs
from tuneloom.llm.jaccard.shingles import summarize_shingles, build_token_sets
from tuneloom.llm.jaccard.tiles import Similarity
from tuneloom.llm.workspace import Materializer, workspace
from tuneloom.operators.joins import skew_aware_join
from tuneloom.runtime.scratch import ship_package, stage


def near_duplicate_groups(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles`, `component_id` and `component_size`.

    `component_id` is the smallest id in the row's connected component, including its own; it is null only if all are.
    """
    groups = _find_duplicate_groups(
        Corpus.of(docs, id_column), similarity, id_column, text_column
    )
    return groups.select("doc_id", "n_shingles", "component_id", "component_size")


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Deduplicate to exactly one row per group, with all its columns: one with the smallest id, nulls last."""
    corpus = Corpus.of(docs, id_column)
    return corpus.without(
        _find_duplicate_groups(corpus, similarity, id_column, text_column).filter(
            col("row") != col("keeper")
        )
    )


def similar_pairs(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> tuple[DataFrame, DataFrame]:
    """Compute the full similarity join, grouping documents with identical sets into equivalence classes.

    Returns every similar pair of classes (`class_a` < `class_b`, `jaccard`), and each row's `doc_id` and
    `class_id`. Near-duplicates produce quadratically many pairs; `near_duplicate_groups` avoids enumerating them.
    """
    corpus = Corpus.of(docs, id_column)
    with workspace(docs.sparkSession) as store:
        members, sets = _group_identical_sets(
            corpus, similarity, id_column, text_column, store
        )
        edges = find_similar_pairs(sets, similarity, store, spanning=False)
        pairs = edges.select(
            col("other").alias("class_a"), col("row").alias("class_b"), "jaccard"
        )
        return stage(pairs), stage(members.select("doc_id", "class_id"))


def _group_identical_sets(
    corpus: Corpus,
    similarity: Similarity,
    id_column: str,
    text_column: str,
    store: Materializer,
) -> tuple[DataFrame, DataFrame]:
    """Return each row's class of identical sets, identified by its first row, and the token sets of those first rows."""
    ship_package(corpus.rows.sparkSession)
    texts = corpus.select(text=text_column)
    summaries = summarize_shingles(texts, similarity.shingle_words, store)
    classes = store(
        summaries.groupBy("digest").agg(
            F.min("row").alias("first"),
            count("*").alias("n_copies"),
            F.min("n_shingles").alias("size"),
        )
    )
    representatives = classes.filter(col("size") > 0).select(
        col("first").alias("row"), col("size").alias("n_shingles")
    )
    sets = store(build_token_sets(texts, summaries, representatives, similarity))
    members = skew_aware_join(
        summaries.select("row", "digest", "n_shingles"),
        classes,
        "digest",
        "n_copies",
        "row",
    )
    class_id = (
        when(col("n_shingles") > 0, col("first"))
        .otherwise(col("row"))
        .alias("class_id")
    )
    return (
        members.select("row", "n_shingles", class_id).join(
            corpus.select(doc_id=id_column), "row"
        ),
        sets,
    )


def _find_duplicate_groups(
    corpus: Corpus, similarity: Similarity, id_column: str, text_column: str
) -> DataFrame:
    with workspace(corpus.rows.sparkSession) as store:
        members, sets = _group_identical_sets(
            corpus, similarity, id_column, text_column, store
        )
        roots = connected_components(
            find_similar_pairs(sets, similarity, store, spanning=True), store
        )
        members = store(members)
        first_member = F.min(
            struct(col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
        ).alias("first")
        classes = members.groupBy("class_id").agg(
            count("*").alias("n_copies"), first_member
        )
        classes = classes.join(roots.toDF("class_id", "root"), "class_id", "left")
        classes = store(classes.withColumn("root", coalesce("root", "class_id")))
        components = classes.groupBy("root").agg(
            F.min("first")["doc_id"].alias("component_id"),
            F.min("first")["row"].alias("keeper"),
            F.sum("n_copies").alias("component_size"),
        )
        classes = skew_aware_join(
            classes.drop("first"),
            store(components),
            "root",
            "component_size",
            "class_id",
        )
        return stage(
            skew_aware_join(members, store(classes), "class_id", "n_copies", "row")
        )
