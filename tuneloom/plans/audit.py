"""Audit the effect of the preparation recipes on a raw table, per row and in aggregate.

Answer lengths are computed map-side, so only questions, ids and lengths are shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    min_by,
    sha2,
    struct,
    unhex,
    when,
    zeroifnull,
)

from tuneloom.defaults import SHORT_ANSWER_WORDS
from tuneloom.functions.text import (
    clean_text,
    raw_word_count,
    remove_newlines,
    strip_tags,
)
from tuneloom.operators.cleaning import drop_incomplete, is_complete, filter_longer_than
from tuneloom.operators.clipping import Fences, clip_lengths
from tuneloom.operators.distributions import (
    BOX_PLOT_COLUMNS,
    quartiles,
    count_rows_where,
    with_box_plot_stats,
)
from tuneloom.operators.duplicates import deduplicate_keep_first, first_by_order
from tuneloom.operators.joins import skew_aware_join
from tuneloom.operators.quantiles import value_counts
from tuneloom.plans.recipes import cleaned_length
from tuneloom.runtime.scratch import checkpoint

# Recipe names used in reports: one runs as a scheduled script, the other in an analysis notebook.
CLEAN_FIRST, MEASURE_FIRST = "script", "notebook"


def classify_row_outcomes(raw: DataFrame) -> DataFrame:
    """Classify each raw row as "missing", "duplicate", "short" or "kept" under the main recipe.

    `winner_row_id` is the row that deduplication retains for the question. `a_len`, the clipped answer length,
    is set only on that row.
    """
    deduped = clip_lengths(checkpoint(_deduplicate_questions(raw)), ["a_len"])
    deduped = deduped.withColumnRenamed("row_id", "winner_row_id")
    outcome = when(_is_long_enough("a_len"), "kept").otherwise("short")
    results = deduped.select(
        col("winner_row_id").alias("row_id"),
        outcome.alias("outcome"),
        "winner_row_id",
        "a_len",
    )

    dup_questions = deduped.filter(col("copies") > 1).drop("a_len")
    duplicates = (
        skew_aware_join(
            drop_incomplete(raw).select("row_id", "question"),
            dup_questions,
            "question",
            "copies",
            "row_id",
        )
        .filter(col("row_id") != col("winner_row_id"))
        .select("row_id", lit("duplicate").alias("outcome"), "winner_row_id")
    )
    missing = raw.filter(~is_complete(raw)).select(
        "row_id", lit("missing").alias("outcome")
    )
    return results.unionByName(duplicates, allowMissingColumns=True).unionByName(
        missing, allowMissingColumns=True
    )


def count_outcomes_by(raw: DataFrame, name: str, group: Column) -> DataFrame:
    """Count the main recipe's outcomes by `group`, a non-null expression that is aliased as `name`.

    Deduplication and IQR fences are computed over the whole table, not per group.
    """
    deduped = clip_lengths(
        checkpoint(_deduplicate_questions(raw, **{name: group}).select(name, "a_len")),
        ["a_len"],
    )
    is_kept = _is_long_enough("a_len")
    outcome_stats = deduped.groupBy(name).agg(
        count_if(~is_kept).alias("n_short"),
        count_if(is_kept).alias("n_kept"),
        avg(when(is_kept, col("a_len"))).alias("mean_a_len"),
    )
    totals = raw.groupBy(group.alias(name)).agg(
        count("*").alias("n_rows"), count_if(~is_complete(raw)).alias("n_missing")
    )
    return (
        totals.join(outcome_stats, name, "left")
        .fillna({"n_short": 0, "n_kept": 0})
        .select(
            name,
            "n_rows",
            "n_missing",
            (col("n_rows") - col("n_missing") - col("n_short") - col("n_kept")).alias(
                "n_duplicate"
            ),
            "n_short",
            "n_kept",
            (col("n_kept") / col("n_rows")).alias("kept_share"),
            "mean_a_len",
        )
    )


def find_question_collisions(raw: DataFrame) -> DataFrame:
    """Find cleaned questions shared by multiple retained pairs, which occur because deduplication precedes cleaning.

    Such pairs can leak across splits. Answers are compared by SHA-256 digest.
    """
    deduped = _deduplicate_questions(raw, digest=unhex(sha2(clean_text("answer"), 256)))
    deduped = checkpoint(deduped.withColumn("question", clean_text("question")))
    return (
        filter_longer_than(clip_lengths(deduped, ["a_len"]))
        .groupBy("question")
        .agg(
            F.min("row_id").alias("first_row_id"),
            F.max("row_id").alias("last_row_id"),
            count("*").alias("n_rows"),
            count_distinct("digest").alias("n_answers"),
        )
        .filter(col("n_rows") > 1)
        .select("first_row_id", "last_row_id", "question", "n_rows", "n_answers")
    )


def compute_topic_fences(raw: DataFrame) -> DataFrame:
    """Compute answer length box plot statistics per cleaned topic, and count outliers by topic and global fences."""
    deduped = _deduplicate_questions(raw, topic=col("topic"))
    lengths = deduped.select(
        clean_text("topic").alias("topic"), col("a_len").alias("value")
    )
    counts = checkpoint(value_counts(lengths, ["topic"]))
    [global_quartiles] = counts.agg(quartiles()).first()
    global_fences = (
        Fences.around(global_quartiles[0], global_quartiles[-1])
        if global_quartiles
        else Fences()
    )
    value = col("value")
    return (
        with_box_plot_stats(counts, ["topic"])
        .groupBy("topic", *BOX_PLOT_COLUMNS)
        .agg(
            F.sum("n").alias("n_pairs"),
            count_rows_where(
                ~value.between(col("lower_fence"), col("upper_fence"))
            ).alias("n_outside_own"),
            count_rows_where(~value.between(*global_fences.columns())).alias(
                "n_outside_global"
            ),
        )
        .select(
            "topic", "n_pairs", *BOX_PLOT_COLUMNS, "n_outside_own", "n_outside_global"
        )
    )


def compute_funnel(raw: DataFrame) -> DataFrame:
    """Count the rows remaining and the rows dropped at each stage of both recipes."""
    questions = _select_rows_per_recipe(raw)
    n_input = F.sum("copies")
    stages = {
        CLEAN_FIRST: {
            "input": n_input,
            "complete": F.sum("complete_copies"),
            "deduplicated": count("clean_row_id"),
            "long_enough": count_if(_is_long_enough("clean_len")),
        },
        MEASURE_FIRST: {
            "input": n_input,
            "deduplicated": count("*"),
            "long_enough": count_if(_is_long_enough("raw_len")),
        },
    }
    funnel_rows = [
        struct(
            lit(recipe).alias("recipe"),
            lit(stage).alias("stage"),
            lit(stage_no).alias("stage_no"),
            zeroifnull(row_counts[stage]).alias("n_rows"),
            zeroifnull(previous_count - row_counts[stage]).alias("n_dropped"),
        )
        for recipe, row_counts in stages.items()
        for stage_no, (stage, previous_count) in enumerate(
            zip(row_counts, [n_input, *row_counts.values()])
        )
    ]
    return questions.agg(array(*funnel_rows).alias("lines")).select(inline("lines"))


def disagreements(raw: DataFrame) -> DataFrame:
    """Return `kept_by` for each row either recipe retains and, for "both", whether the cleaned texts match."""
    questions = _select_rows_per_recipe(
        raw,
        same_question=clean_text("question") == remove_newlines("question"),
        same_answer=clean_text("answer") == remove_newlines(strip_tags("answer")),
    )
    clean_row_id = when(_is_long_enough("clean_len"), col("clean_row_id"))
    raw_row_id = when(_is_long_enough("raw_len"), col("row_id"))

    def build_row(row_id: Column, kept_by: str) -> Column:
        return struct(row_id.alias("row_id"), lit(kept_by).alias("kept_by"))

    same_row = clean_row_id == raw_row_id
    rows = when(same_row, array(build_row(raw_row_id, "both"))).otherwise(
        array(
            build_row(clean_row_id, CLEAN_FIRST), build_row(raw_row_id, MEASURE_FIRST)
        )
    )
    flags = [
        when(same_row, col(flag)).alias(flag)
        for flag in ("same_question", "same_answer")
    ]
    return questions.select(inline(rows), *flags).filter(col("row_id").isNotNull())


def _is_long_enough(length: str) -> Column:
    return col(length) > SHORT_ANSWER_WORDS


def _deduplicate_questions(raw: DataFrame, **carry: Column) -> DataFrame:
    """Deduplicate by question as the main recipe does, returning `row_id`, unclipped `a_len`, `copies` and `carry`."""
    aggs = {
        name: first_by_order(value)
        for name, value in {"a_len": cleaned_length(), **carry}.items()
    }
    deduped = deduplicate_keep_first(drop_incomplete(raw), copies=count("*"), **aggs)
    return deduped.select("question", "row_id", "copies", *aggs)


def _select_rows_per_recipe(raw: DataFrame, **carry: Column) -> DataFrame:
    """Return the row each recipe selects per question, with its clipped answer length, in a single scan.

    The main recipe selects the first complete row; the other selects the same row or an earlier incomplete one.
    """
    complete_id, incomplete_id = (
        when(cond, col("row_id")) for cond in (is_complete(raw), ~is_complete(raw))
    )
    questions = raw.groupBy("question").agg(
        count("*").alias("copies"),
        count(complete_id).alias("complete_copies"),
        F.min("row_id").alias("row_id"),
        F.min(complete_id).alias("clean_row_id"),
        min_by(raw_word_count("answer"), complete_id).alias("complete_len"),
        min_by(raw_word_count("answer"), incomplete_id).alias("incomplete_len"),
        # Cleaning does not change the word count of an answer without tags, so skip recounting those.
        min_by(when(col("answer").contains("<"), cleaned_length()), complete_id).alias(
            "untagged_len"
        ),
        *[first_by_order(value).alias(name) for name, value in carry.items()],
    )
    same_row = col("row_id") == col("clean_row_id")
    lengths = {
        "raw_len": when(same_row, col("complete_len")).otherwise(col("incomplete_len")),
        "clean_len": coalesce("untagged_len", "complete_len"),
    }
    return clip_lengths(
        checkpoint(questions.withColumns(lengths).drop("question")), list(lengths)
    )
