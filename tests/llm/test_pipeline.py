import random

import corpus_pipeline
from tests.helpers import to_sorted_tuples, write_file
from tests.llm.corpora import documents, apply_random_edits, generate_text
from tuneloom.runtime.scratch import stage

DOCS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ITEMS_SCHEMA = "item_id long, text string"


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(1)
    benchmark_text = generate_text(rng, 30)
    clean_texts = [generate_text(rng, 200) for _ in range(29)] + [
        generate_text(rng, 30_000)
    ]
    write_file(tmp_path / "benchmark.parquet", [(1, benchmark_text)], ITEMS_SCHEMA)
    texts = [
        *clean_texts,
        f"{generate_text(rng, 100)} {benchmark_text}",
        clean_texts[0],
        apply_random_edits(rng, clean_texts[1], 2),
        None,
        "",
        "spam " * 50,
    ]
    rows = [
        (i, text, None, ["a", "b", None][i % 3], None) for i, text in enumerate(texts)
    ]
    docs = documents(
        spark, [*rows, rows[2], (None, clean_texts[3], "en", "a", 0)], DOCS_SCHEMA
    )

    results = [docs]
    for _, stage_fn in corpus_pipeline.STAGES:
        results.append(stage(stage_fn(spark, results[-1], str(tmp_path))))
    filtered, deduplicated, decontaminated, mixed, sharded = (
        [row[0] for row in to_sorted_tuples(df, "doc_id")] for df in results[1:]
    )
    assert filtered == [None, *sorted([*range(33), 2])]
    assert deduplicated == list(range(31))
    assert decontaminated == list(range(30))
    assert mixed == sharded
    assert [result.columns for result in results[1:]] == [docs.columns] * 4 + [
        [*docs.columns, "shard"]
    ]
    output_rows = to_sorted_tuples(results[-1], "text", "n_chars")
    assert all(len(text) == n_chars for text, n_chars in output_rows)
    assert sum(len(text.split()) for text, _ in output_rows) == 1.5 * (
        29 * 200 + 30_000
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    write_file(tmp_path / "documents.parquet", [], DOCS_SCHEMA)
    write_file(tmp_path / "benchmark.parquet", [], ITEMS_SCHEMA)
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_cli_writes_shards_for_sample_corpus(spark, sample_dir, tmp_path):
    corpus_pipeline.main(["--data", sample_dir, "--output", str(tmp_path)])
    shards = spark.read.parquet(str(tmp_path))
    assert shards.columns == ["doc_id", "text", "lang", "source", "n_chars", "shard"]
    assert {n for _, n in to_sorted_tuples(shards.groupBy("doc_id").count())} == {1, 2}
