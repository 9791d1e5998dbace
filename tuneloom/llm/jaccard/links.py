"""Co-locate token sets that share a prefix token in a common tile, without enumerating their pairs.

Each set is grouped by its `home`, the most central set that it shares a prefix token with, and large groups are
split into blocks. The first pass compares within blocks. The home set is replicated to each of its blocks, so a
huge group of near-duplicates is connected in linear time. The second pass covers the rest exactly: when the sets
containing a token span several blocks and are not known to be connected, those blocks are compared. Signatures
are compared first, and full sets are shuffled only where a candidate pair remains.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    element_at,
    explode,
    floor,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    when,
    xxhash64,
)

from tuneloom.llm.jaccard.screening import screen_seats
from tuneloom.llm.jaccard.tiles import (
    PAIRS_SCHEMA,
    SCORED_PAIRS_SCHEMA,
    Similarity,
    all_links,
    spanning_links,
)
from tuneloom.llm.workspace import Materializer
from tuneloom.operators.joins import skew_aware_join, build_key_prefilter
from tuneloom.runtime.session import slice_rows

# A block's matrices are quadratic in its number of sets, so each set's load is at least 1 / _MAX_BLOCK_SETS.
_MAX_BLOCK_SETS = 500
# In the second pass, a group that fills less than this fraction of a block shares one with other groups.
_SMALL_LOAD = 0.25


def find_similar_pairs(
    sets: DataFrame, similarity: Similarity, store: Materializer, spanning: bool
) -> DataFrame:
    """Return all similar pairs of `sets` with their `jaccard`, or, if `spanning`, a subset with the same connectivity."""
    sets = sets.withColumns(
        {
            # Sets with the most common shingles rank lowest: among near-duplicates, that is the original.
            "rank": shiftleft((col("commonness") * -(1 << 16)).cast("long"), 40)
            + shiftrightunsigned(xxhash64("row"), 24),
            "load": greatest(
                col("size") / similarity.block_tokens, lit(1 / _MAX_BLOCK_SETS)
            ),
            # The most frequent shingle, which most pages of one template have in common.
            "kin": element_at("tokens", -1),
        }
    )
    postings = _build_candidate_postings(sets, similarity.percent, store)
    home_assignments = postings.groupBy("row").agg(
        min_by("hub", "hub_rank").alias("home")
    )
    members, block_counts = _assign_blocks(
        store(home_assignments.join(sets.select("row", "rank", "load", "kin"), "row")),
        store,
    )

    home_replicas = block_counts.select(
        "home", explode(sequence(lit(0).cast("long"), col("n_parts") - 1)).alias("part")
    )
    assignments = (
        members.select("row", "block")
        .union(home_replicas.select("home", xxhash64("home", "part")))
        .distinct()
    )
    assignments = assignments.select(
        "row", col("block").alias("tile"), col("row").alias("label")
    )
    in_block_pairs = store(
        _compare_within_tiles(assignments, sets, similarity, spanning)
    )

    known_pairs = in_block_pairs if spanning else in_block_pairs.limit(0)
    members = members.join(known_pairs, "row", "left").withColumn(
        "label", coalesce("other", "row")
    )
    assignments = store(_assign_cross_block_tiles(postings, members, store))
    assignments = store(
        screen_seats(
            assignments, _prefilter_assigned_sets(sets, assignments), similarity
        )
    )
    cross_block_pairs = _compare_within_tiles(
        assignments, _prefilter_assigned_sets(sets, assignments), similarity, spanning
    )
    return (
        in_block_pairs.union(cross_block_pairs)
        if spanning
        else in_block_pairs.union(cross_block_pairs).distinct()
    )


def _compare_within_tiles(
    assignments: DataFrame, sets: DataFrame, similarity: Similarity, spanning: bool
) -> DataFrame:
    """Shuffle token sets to their assigned tiles, and find the similar pairs within each tile."""
    kernel, schema = (
        (spanning_links, PAIRS_SCHEMA) if spanning else (all_links, SCORED_PAIRS_SCHEMA)
    )
    tiles = assignments.join(
        sets.select("row", "rank", "size", "tokens"), "row"
    ).groupBy("tile")
    return tiles.applyInArrow(lambda tile: kernel(tile, similarity), schema)


def _prefilter_assigned_sets(sets: DataFrame, assignments: DataFrame) -> DataFrame:
    """Drop most sets without a tile assignment, before any shuffle."""
    return build_key_prefilter(assignments.select("row"))(sets)


def _build_candidate_postings(
    sets: DataFrame, percent: int, store: Materializer
) -> DataFrame:
    """Return postings for the prefix tokens, under the first order, that could yield a match, with each token's `hub`.

    Positional filter: if a token is the first that two sets share, only the tokens from there on can overlap.
    That limits the size of a matching set to `max_partner`.
    """
    prefix_size = size("tokens") - floor((col("size") * percent + 99) / 100) + 1
    prefixes = sets.withColumns(
        {
            "n_shared": size("tokens"),
            "tokens": F.slice("tokens", 1, prefix_size.cast("int")),
        }
    )
    postings = prefixes.select(
        "row", "rank", "size", "n_shared", posexplode("tokens").alias("place", "token")
    )
    max_overlap = (col("n_shared") - col("place")).cast("long")
    postings = postings.withColumn(
        "max_partner", floor(max_overlap * (100 + percent) / percent) - col("size")
    )
    token_stats = postings.groupBy("token").agg(
        count("*").alias("n_holders"),
        F.min("size").alias("smallest"),
        min_by("row", "rank").alias("hub"),
        F.min("rank").alias("hub_rank"),
    )
    postings = skew_aware_join(
        postings,
        store(token_stats.filter(col("n_holders") > 1)),
        "token",
        "n_holders",
        "row",
    )
    candidates = postings.filter(col("max_partner") >= col("smallest"))
    return store(
        candidates.select("token", "row", "size", "max_partner", "hub", "hub_rank")
    )


def _assign_blocks(
    members: DataFrame, store: Materializer, unit: str = "row"
) -> tuple[DataFrame, DataFrame]:
    """Hash-partition each `home` by `unit`. Return the members with their `block`, and each home's `n_parts`."""
    block_counts = store(
        members.groupBy("home").agg(
            count("*").alias("n_members"), ceil(F.sum("load")).alias("n_parts")
        )
    )
    block = xxhash64("home", pmod(xxhash64(unit), "n_parts"))
    joined = skew_aware_join(members, block_counts, "home", "n_members", "row")
    return store(joined.select(*members.columns, block.alias("block"))), block_counts


def _assign_cross_block_tiles(
    postings: DataFrame, members: DataFrame, store: Materializer
) -> DataFrame:
    """Return tile assignments (`row`, `tile`, `label`) that cover all pairs left unresolved by the first pass."""
    postings = store(
        postings.drop("hub", "hub_rank").join(
            members.select("row", "rank", "block", "label"), "row"
        )
    )
    is_unresolved = (F.min("label") != F.max("label")) & (
        F.min("block") != F.max("block")
    )
    token_stats = postings.groupBy("token").agg(
        is_unresolved.alias("is_open"),
        count("*").alias("n_holders"),
        min_by("label", "rank").alias("core"),
    )
    postings = skew_aware_join(
        postings, store(token_stats.filter("is_open")), "token", "n_holders", "row"
    )
    in_core = (col("label") == col("core")).alias("in_core")
    postings = store(
        postings.select(
            "token", "n_holders", "row", "size", "max_partner", "label", in_core
        )
    )

    # Sets not connected to their home form a separate group, so that few tiles involve them. But a set is replicated
    # for every block it is compared with, so small groups are packed, unsplit, into blocks by frequent shingle (`kin`).
    group = xxhash64("home", col("label") == col("home")).alias("group")
    unresolved = store(
        members.join(postings.select("row"), "row", "semi").select(
            "row", "load", "kin", group
        )
    )
    aggregates = (
        count("*").alias("n_sets"),
        (F.sum("load") < _SMALL_LOAD).alias("is_small"),
        F.max("kin").alias("kin"),
    )
    group_stats = store(unresolved.groupBy("group").agg(*aggregates))
    regrouped = skew_aware_join(
        unresolved.drop("kin"), group_stats, "group", "n_sets", "row"
    ).selectExpr(
        "row",
        "load",
        "if(is_small, kin, group) AS home",
        "if(is_small, group, row) AS unit",
    )
    blocks, _ = _assign_blocks(store(regrouped), store, "unit")
    candidates = find_target_blocks(
        postings.join(blocks.select("row", "block"), "row"), store
    )
    size_filter = (col("max_partner") >= col("smallest")) & (
        col("size") <= col("largest_partner")
    )
    tile = xxhash64(least("block", "target"), greatest("block", "target"))
    return (
        candidates.filter(size_filter)
        .select("row", tile.alias("tile"), "label")
        .distinct()
    )


def find_target_blocks(postings: DataFrame, store: Materializer) -> DataFrame:
    """Join each posting to every `target` block where its token occurs in sets it may not yet be connected to.

    Frequent tokens are salted to limit skew. The side that includes the token's core, which may be a huge group
    of near-duplicates, is hash-partitioned across the salts, and the side outside the core is replicated to each.
    """
    n_salts = ceil(col("n_holders") / slice_rows(postings.sparkSession))

    def explode_salts(replicate: Column, hash_column: str) -> Column:
        hashed_salt = array(pmod(xxhash64(hash_column), n_salts))
        return explode(
            when(replicate, sequence(lit(0).cast("long"), n_salts - 1)).otherwise(
                hashed_salt
            )
        )

    targets = store(
        postings.groupBy(
            "token",
            "n_holders",
            col("in_core").alias("to_core"),
            col("block").alias("target"),
        ).agg(
            F.min("size").alias("smallest"),
            F.max("max_partner").alias("largest_partner"),
        )
    )
    # A token's core is already connected, so its sets only probe for sets outside it.
    sides = when(col("in_core"), array(lit(False))).otherwise(
        array(lit(False), lit(True))
    )
    probes = postings.withColumn("to_core", explode(sides)).withColumn(
        "salt", explode_salts(col("to_core"), "row")
    )
    targets = targets.withColumn("salt", explode_salts(~col("to_core"), "target")).drop(
        "n_holders"
    )
    return probes.join(targets, ["token", "to_core", "salt"])
