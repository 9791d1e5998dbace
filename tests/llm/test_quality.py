import random
from collections import Counter

import pytest

from tests.helpers import frame, to_sorted_tuples
from tests.llm.corpora import (
    DOCS_WITH_SOURCE_SCHEMA,
    documents,
    sort_rows,
    generate_text,
)
from tuneloom.llm import queries
from tuneloom.llm.quality import (
    drop_low_quality,
    host_failure_rates,
    evaluate_quality,
    url_domain,
)

METRIC_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def brute_force_quality_metrics(doc_id: int | None, text: str | None) -> tuple:
    data = (text or "").encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.split()]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + k
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for k in range(5)
        }
    )
    n_symbols, failed = sum(map(data.count, b"#*$%&|<>")), len(
        words
    ) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        doc_id,
        len(words),
        len(b"".join(words).decode()),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_edge_case_rows_match_brute_force(spark):
    rng = random.Random(1)
    repeated_ngram = "a b c d e a b c d e "
    texts = [
        None,
        "",
        " \n\n \n ",
        "x " * 5,
        "x " * 6,
        "é\xa0😀 #a|b\n<c>\n<c>\n<c> \r\x0b\x0c\x85",
        generate_text(rng, 9),
    ]
    texts += [
        generate_text(rng, 10),
        repeated_ngram + generate_text(rng, 40),
        repeated_ngram + generate_text(rng, 39),
        generate_text(rng, 80_000, 12),
    ]
    texts += [generate_text(rng, 30, 2) for _ in range(20)]
    rows = [(i, text, None) for i, text in enumerate(texts)] + [
        (7, texts[7], None),
        (None, texts[8], None),
    ]
    actual = evaluate_quality(documents(spark, rows, DOCS_WITH_SOURCE_SCHEMA))
    expected = [brute_force_quality_metrics(*row[:2]) for row in rows]
    assert to_sorted_tuples(actual, *METRIC_COLUMNS) == sort_rows(expected)
    assert actual.filter("kept = base_failed").isEmpty()


def test_drops_entire_low_quality_host_unless_sample_is_too_small(spark, as_if_huge):
    rng = random.Random(2)
    page_counts_by_host = {
        "hot": (400, 30),
        "spam": (10, 90),
        "small": (1, 2),
        None: (1, 20),
    }
    page_counts_by_host |= {f"site{i}": (20, i % 4) for i in range(30)}
    pages = [
        (
            host,
            (
                generate_text(rng, 20)
                if i < n_good
                else rng.choice(
                    ["too short", generate_text(rng, 20).replace(" ", "$$ ")]
                )
            ),
        )
        for host, (n_good, n_bad) in page_counts_by_host.items()
        for i in range(n_good + n_bad)
    ]
    docs = documents(
        spark,
        [(i, text, host) for i, (host, text) in enumerate(pages)],
        DOCS_WITH_SOURCE_SCHEMA,
    )
    filtered = drop_low_quality(docs)
    assert filtered.columns == docs.columns
    assert to_sorted_tuples(filtered, "source", "text") == sort_rows(
        [p for p in pages if p[0] != "spam" and p[1] != "too short"]
    )


def test_recovers_beta_prior_from_simulated_hosts(spark):
    rng = random.Random(3)
    rates = [rng.betavariate(2, 8) for _ in range(2000)]
    outcomes = [
        (str(host), rng.random() < rate)
        for host, rate in enumerate(rates)
        for _ in range(rng.randint(3, 30))
    ]
    hosts = host_failure_rates(
        frame(
            spark, [*outcomes, *[("probe", True)] * 10], "host string, failed boolean"
        )
    )
    assert hosts.filter("host = 'probe'").first().host_failure_rate == pytest.approx(
        (10 + 2) / (10 + 10), abs=0.05
    )


def test_extracts_domain_from_url(spark):
    urls = frame(
        spark,
        [("https://WWW.Example.com:8080/a?b",), ("no url",), (None,)],
        "url string",
    )
    assert to_sorted_tuples(urls.select(url_domain("url"))) == [
        (None,),
        (None,),
        ("example.com",),
    ]


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(documents(spark, [], DOCS_WITH_SOURCE_SCHEMA)).count() == 0


def test_query_matches_brute_force(spark, sample_dir):
    rows = to_sorted_tuples(
        queries.read_corpus_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    assert to_sorted_tuples(
        queries.quality_verdicts(spark, sample_dir), *METRIC_COLUMNS
    ) == [brute_force_quality_metrics(*row) for row in rows]
