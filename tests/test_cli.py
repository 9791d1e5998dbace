"""The command line, from raw pairs to an evaluation. The pairs are made up for the tests."""

from pathlib import Path

import pytest
import tokenizers

from tests.helpers import to_sorted_tuples, write_file
from tests.toy_model import VOCABULARY, request
from tuneloom.cli import main
from tuneloom.sources.tables import SCHEMAS


@pytest.fixture
def run(spark, capsys):
    def run_command(*args, **options):
        main(
            [
                *args,
                *[
                    f"--{name.replace('_', '-')}={value}"
                    for name, value in options.items()
                ],
            ]
        )
        return capsys.readouterr().out.strip()

    return run_command


@pytest.fixture
def raw(tmp_path):
    rows = [(f"a{i}", "b c d e " * i) for i in range(11)]
    return write_file(tmp_path / "raw.parquet", rows, "question string, answer string")


@pytest.fixture
def vocab(spark, tmp_path):
    return write_file(tmp_path / "vocab.parquet", VOCABULARY, SCHEMAS["token_vocab"])


def test_pack_reads_csv_written_by_prepare(spark, run, raw, vocab, tmp_path):
    run(
        "prepare",
        input=raw,
        train=tmp_path / "train",
        val=tmp_path / "val",
        csv=tmp_path / "csv",
    )
    output_dir = run(
        "pack", input=tmp_path / "csv", tokenizer=vocab, output=tmp_path / "packed"
    )
    assert (
        sum(
            len(lengths)
            for (lengths,) in to_sorted_tuples(
                spark.read.parquet(f"{output_dir}/packs"), "seq_lengths"
            )
        )
        == 10
    )


def test_metrics_evaluate_and_generate_accept_training_output(
    spark, run, vocab, tmp_path
):
    examples_path = write_file(
        tmp_path / "tokens.parquet", [(1, "train", [1, 4, 5, 6])], SCHEMAS["token_rows"]
    )
    run("train", input=examples_path, vocab=vocab, output=tmp_path / "run", max_steps=1)
    result_dir = tmp_path / "run" / "result"
    series_df = spark.read.parquet(
        run("metrics", input=f"{result_dir}/log", output=tmp_path / "charts")
        + "/combined"
    )
    assert to_sorted_tuples(series_df, "series", "step") == [("train", 0), ("train", 1)]

    model_options = {"weights": f"{result_dir}/model", "vocab": vocab}
    (tmp_path / "test.csv").write_text("question,answer\nab,c\n")
    assert "eval_loss" in run(
        "evaluate",
        input=tmp_path / "test.csv",
        quarantine=tmp_path / "bad",
        **model_options,
    )
    requests_path = write_file(
        tmp_path / "requests.parquet", [request(1)], SCHEMAS["chat_requests"]
    )
    assert "abc|" in run(
        "generate",
        input=requests_path,
        output=tmp_path / "replies",
        max_new_tokens=3,
        **model_options,
    )


def test_accepts_custom_model_tokenizer_file_and_chat_format(spark, run, tmp_path):
    tokenizer = tokenizers.Tokenizer(
        tokenizers.models.WordLevel({"?": 0, "a": 1, "b": 2}, unk_token="?")
    )
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.WhitespaceSplit()
    tokenizer.save(str(tmp_path / "letters.json"))
    markers = {
        "begin": "",
        "header_open": "",
        "header_close": r"\n",
        "end_of_turn": ";",
    }
    custom_options = {"tokenizer": tmp_path / "letters.json", **markers}

    write_file(
        tmp_path / "set" / "train.parquet",
        [(1, "a", "b")],
        "pair_id bigint, question string, answer string",
    )
    job_options = {
        "input": tmp_path / "set",
        "output": tmp_path / "batches",
        "format": "parquet",
    }
    output_dir = run(
        "batches",
        "--add-markers",
        system_prompt="a",
        system_preamble="b ",
        **job_options,
        **custom_options,
    )
    expected_ids = [0, 2, 1, 3, 0, 1, 3, 0, 2, 3]
    assert to_sorted_tuples(spark.read.parquet(output_dir), "padded_ids", "labels") == [
        (expected_ids, [-100] * 8 + expected_ids[8:])
    ]

    source = "import numpy\ndef load(): return lambda ids, mask, wanted: numpy.tile([0, 0, 50], (wanted.sum(), 1))"
    (tmp_path / "always_b.py").write_text(source)
    spark.sparkContext.addPyFile(str(tmp_path / "always_b.py"))
    custom_options["model_factory"] = "always_b:load"
    (tmp_path / "test.csv").write_text("question,answer\na,b\n")
    assert "always_b" in run(
        "evaluate",
        input=tmp_path / "test.csv",
        quarantine=tmp_path / "bad",
        **custom_options,
    )
    requests_path = write_file(
        tmp_path / "requests.parquet", [request(1)], SCHEMAS["chat_requests"]
    )
    assert "[2, 2, 2]" in run(
        "generate",
        input=requests_path,
        output=tmp_path / "replies",
        max_new_tokens=3,
        **custom_options,
    )


def test_analyse_writes_all_tables(run, raw, tmp_path):
    output_dir = Path(run("analyse", input=raw, output=tmp_path / "analysis"))
    expected_tables = {
        "columns",
        "texts",
        "histogram",
        "density",
        "box_plots",
        "outliers",
        "longest",
    }
    assert {
        path.parent.name for path in output_dir.glob("*/*.parquet")
    } == expected_tables


def test_publishes_named_query(spark, run, sample_dir, tmp_path):
    assert "head_rows" in run("queries")
    assert (
        spark.read.parquet(
            run("query", "head_rows", data=sample_dir, output=tmp_path)
        ).count()
        == 5
    )


def test_streaming_command_exits_after_processing_available_data(run, tmp_path):
    write_file(
        tmp_path / "log" / "0.parquet",
        [(1, 7, 10, None, 2.5, None)],
        SCHEMAS["train_log"],
    )
    assert "2.5|" in run(
        "stream-curves", input=tmp_path / "log", output=tmp_path / "job"
    )


def test_missing_path_argument_is_a_usage_error():
    with pytest.raises(SystemExit):
        main(["prepare", "--input", "raw.parquet"])
