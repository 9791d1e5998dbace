"""Filter documents by quality rules, and entire hosts by the failure rate of their documents.

Each host's failure rate is shrunk towards the mean using a beta prior fitted to all hosts, so that a few bad
pages do not exclude a small site while many do exclude a large one. No Python runs on the executors.

Null text has no words and therefore fails. Duplicate rows each count towards their host's rate. Documents with a
null host are evaluated on document-level rules only. A host exactly at the threshold passes.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    arrays_zip,
    avg,
    col,
    concat_ws,
    count_if,
    get,
    inline,
    least,
    length,
    lit,
    lower,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_parse_url,
    var_pop,
    when,
    xxhash64,
    zeroifnull,
)

from tuneloom.llm.corpus import Corpus
from tuneloom.llm.expressions import NON_WHITESPACE_PATTERN, let, null_to_empty, words
from tuneloom.llm.workspace import workspace
from tuneloom.operators.joins import skew_aware_join
from tuneloom.runtime.scratch import stage


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. The first two reject a document directly; any violation counts as a failure for its host."""

    min_words: int = 10
    max_repeat_percent: int = 20
    window_words: int = 5
    max_symbols_per_word: float = 0.1
    max_duplicate_line_share: float = 0.3
    mean_word_length: tuple[float, float] = (3, 10)
    max_host_failure_rate: float = 0.5
    #: Lower and upper bounds on the prior's strength, as a pseudo-count of documents.
    prior_strength: tuple[float, float] = (2, 1000)


def evaluate_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    host_column: str = "source",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's `doc_id`, `text_metrics`, `base_failed`, `kept`, `host` and smoothed `host_failure_rate`."""
    texts = Corpus.of(docs, id_column).select(
        doc_id=id_column, host=host_column, text=text_column
    )
    return _apply_quality_rules(texts, rules).drop("row")


def drop_low_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    host_column: str = "source",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, preserving all columns."""
    corpus = Corpus.of(docs, id_column)
    results = _apply_quality_rules(
        corpus.select(doc_id=id_column, host=host_column, text=text_column), rules
    )
    return corpus.without(results.filter(~col("kept")))


def url_domain(url: Column | str) -> Column:
    """Extract the lowercase host from a URL, without a leading "www.". Return null for a malformed URL."""
    return regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^www\.", "")


def text_metrics(text: Column, window_words: int) -> Column:
    """Return a struct of quality metrics computed over the whole text.

    `word_chars` counts code points in words, `n_dup_lines` counts non-blank lines that duplicate an earlier line, and
    `n_repeat_words` counts words covered by an n-gram of `window_words` words that occurs more than once.
    """
    text = null_to_empty(text)

    def build_metrics(parts: Column) -> Column:
        word_array, lines = parts["words"], parts["lines"]
        counts = {
            "n_words": size(word_array),
            "word_chars": length(concat_ws("", word_array)),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": when(
                size(word_array) > window_words,
                _count_repeated_words(word_array, window_words),
            ).otherwise(0),
            "n_lines": size(lines),
        }
        return struct(
            *[count.cast("long").alias(name) for name, count in counts.items()]
        )

    non_blank_lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(NON_WHITESPACE_PATTERN)
    )
    return let(
        struct(words(text).alias("words"), non_blank_lines.alias("lines")),
        build_metrics,
    )


def host_failure_rates(
    outcomes: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Aggregate (`host`, `failed`) rows into per-host `n_docs`, `n_failed` and posterior mean `host_failure_rate`."""
    hosts = stage(
        outcomes.groupBy("host").agg(
            F.count("*").alias("n_docs"), count_if("failed").alias("n_failed")
        )
    )
    has_host = col("host").isNotNull()
    mean, strength = _fit_beta_prior(hosts.filter(has_host), *rules.prior_strength)
    posterior = (col("n_failed") + mean * strength) / (col("n_docs") + strength)
    return hosts.withColumn("host_failure_rate", when(has_host, posterior))


def _apply_quality_rules(texts: DataFrame, rules: QualityRules) -> DataFrame:
    n_words, (min_mean_length, max_mean_length) = col("n_words"), rules.mean_word_length
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    failed = (
        base_failed
        | (col("n_symbols") > rules.max_symbols_per_word * n_words)
        | (col("n_dup_lines") > rules.max_duplicate_line_share * col("n_lines"))
        | ~col("word_chars").between(
            min_mean_length * n_words, max_mean_length * n_words
        )
    )
    metrics = inline(array(text_metrics(col("text"), rules.window_words)))
    with workspace(texts.sparkSession):
        doc_metrics = stage(texts.select("row", "doc_id", "host", metrics))
        hosts = host_failure_rates(
            doc_metrics.select("host", failed.alias("failed")), rules
        )
        joined = skew_aware_join(doc_metrics, hosts, "host", "n_docs", "row")
    passed = ~base_failed & (
        zeroifnull("host_failure_rate") <= rules.max_host_failure_rate
    )
    return joined.select(
        *doc_metrics.drop("host", "n_lines").columns,
        base_failed.alias("base_failed"),
        passed.alias("kept"),
        "host",
        "host_failure_rate",
    )


def _fit_beta_prior(
    hosts: DataFrame, min_strength: float, max_strength: float
) -> tuple[float, float]:
    """Estimate the beta prior's mean and strength by the method of moments for beta-binomial counts."""
    rate = col("n_failed") / col("n_docs")
    mean, variance, noise_fraction = hosts.agg(
        avg(rate), var_pop(rate), avg(1 / col("n_docs"))
    ).first()
    if not variance or noise_fraction == 1:
        return mean or 0.0, max_strength
    # The intraclass correlation measures overdispersion: variance in the rates beyond sampling noise.
    correlation = (variance / (mean * (1 - mean)) - noise_fraction) / (
        1 - noise_fraction
    )
    return mean, (
        min(max(1 / correlation - 1, min_strength), max_strength)
        if correlation > 0
        else max_strength
    )


def _count_repeated_words(word_array: Column, window_words: int) -> Column:
    """Count words in repeated n-grams, compared by 64-bit hash. Only the few texts with a repeat need a sort."""
    starts = sequence(lit(0), size(word_array) - window_words)
    ngram_hashes = transform(
        starts,
        lambda start: xxhash64(
            *[get(word_array, start + k) for k in range(window_words)]
        ),
    )

    def find_repeated_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["hash"].isin(
                get(sorted_ngrams, i - 1)["hash"], get(sorted_ngrams, i + 1)["hash"]
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(positions: Column) -> Column:
        new_word_counts = transform(
            positions,
            lambda pos, i: least(pos - get(positions, i - 1), lit(window_words)),
        )
        return aggregate(new_word_counts, lit(0), lambda acc, n: acc + n)

    def count_from_hashes(hashes: Column) -> Column:
        sorted_ngrams = sort_array(
            arrays_zip(hashes.alias("hash"), starts.alias("start"))
        )
        all_distinct = size(array_distinct(hashes)) == size(hashes)
        return when(all_distinct, 0).otherwise(
            let(let(sorted_ngrams, find_repeated_starts), count_covered_words)
        )

    return let(ngram_hashes, count_from_hashes)
