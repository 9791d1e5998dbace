"""End-to-end batch job tests, from input paths to published files. All pairs and malformed records are synthetic."""

import json
import math
from collections import Counter, defaultdict
from itertools import accumulate, batched
from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq
import pytest

from tests import brute_force
from tests.helpers import (
    assert_same_rows,
    find_files_without_values,
    frame,
    make_memory_limited_tokenizer,
    get_physical_plan,
    settings,
    run_duckdb_query,
    to_sorted_tuples,
    unreadable,
    write_file,
)
from tests.odd_rows import BOM, FIVE_WORDS, NOON
from tuneloom.defaults import SYSTEM_PROMPT
from tuneloom.functions.chat import ChatTemplate
from tuneloom.models.tokenizers import VocabularyTokenizer
from tuneloom.plans import datasets as dataset_jobs
from tuneloom.plans import prepare
from tuneloom.plans.datasets import DatasetSettings, read_packs
from tuneloom.plans.deliveries import PreparedTable
from tuneloom.plans.metrics import (
    CurveTable,
    log_from_states,
    read_series,
    report_metrics,
)
from tuneloom.plans.prepare import prepare_chat_files, prepare_prompt_files
from tuneloom.plans.recipes import run_main_recipe
from tuneloom.queries import datasets, datasets_sql, preparation, preparation_sql
from tuneloom.runtime.session import BUCKET_BYTES
from tuneloom.sources.tables import SCHEMAS
from tuneloom.sources.versions import VersionedOutput

RAW_SCHEMA = "row_id bigint, question string, answer string"
CHAR_TOKENIZER = VocabularyTokenizer({chr(code): code for code in range(32, 127)})
MINIMAL_SETTINGS = DatasetSettings("", ChatTemplate("", "[", "]", ";"), max_tokens=200)


def read_json_lines(folder):
    return [
        line
        for path in sorted(Path(folder).glob("*.json"))
        for line in path.read_text("utf-8").splitlines()
    ]


def die(*args, **options):
    raise InterruptedError


def assert_three_way_split(rows):
    split_sizes = Counter(row["split"] for row in rows)
    assert split_sizes["test"] == math.ceil(len(rows) / 10)
    assert split_sizes["val"] == math.ceil(0.1667 * (len(rows) - split_sizes["test"]))
    assert set(split_sizes) == {"train", "val", "test"}


def assert_tightly_packed(rows, id_column):
    packs = defaultdict(list)
    for row in sorted(rows, key=lambda row: row["pack_offset"]):
        packs[row["pack_id"]].append(row)
    for pack in packs.values():
        *offsets, total_tokens = accumulate(
            (len(row["input_ids"]) for row in pack), initial=0
        )
        assert [row["pack_offset"] for row in pack] == offsets
        assert total_tokens <= 1024
        assert len({row["split"] for row in pack}) == 1
    for split, n_packs in Counter(pack[0]["split"] for pack in packs.values()).items():
        lengths = [
            len(row["input_ids"])
            for row in sorted(rows, key=lambda row: row[id_column])
            if row["split"] == split
        ]
        assert n_packs == sum(
            max(brute_force.pack(sorted(group)[::-1], 1024)) + 1
            for group in batched(lengths, 1000)
        )


def without(rows, *columns):
    return [
        {name: value for name, value in row.items() if name not in columns}
        for row in rows
    ]


@pytest.mark.parametrize(
    ("query", "statement", "share"),
    [
        (preparation.prepare_qa, preparation_sql.PREPARED_PAIRS, 0.2),
        (preparation.prepare_qa_notebook, preparation_sql.LIGHTLY_PREPARED_PAIRS, 0.1),
    ],
    ids=["clean first", "measure first"],
)
def test_recipes_match_reference_sql_without_python_udfs(
    spark, data_dir, stored_plans, query, statement, share
):
    result_df = query(spark, data_dir)
    rows = result_df.toArrow().to_pylist()
    assert_same_rows(without(rows, "split"), run_duckdb_query(data_dir, statement))
    n_val_rows = math.ceil(share * len(rows))
    assert Counter(row["split"] for row in rows) == {
        "val": n_val_rows,
        "train": len(rows) - n_val_rows,
    }
    assert "Python" not in "".join([*stored_plans, get_physical_plan(result_df)])


@pytest.mark.parametrize(
    ("lengths", "kept"),
    [([1, 20, 20, 20, 20], 5), ([2, 2, 2, 2, 50], 0), ([2, 3, 4], 1)],
)
def test_length_filter_uses_clamped_length(spark, lengths, kept):
    raw_df = frame(
        spark,
        [
            (row_id, f"q{row_id}", "word " * length)
            for row_id, length in enumerate(lengths)
        ],
        RAW_SCHEMA,
    )
    assert run_main_recipe(raw_df).count() == kept


def test_chat_files_are_complete_and_overwritten_on_rerun(spark, tmp_path, monkeypatch):
    paths = [str(tmp_path / name) for name in ("train", "val", "csv")]
    schema = f"{RAW_SCHEMA}, `asked.in` bigint, a_len double"
    for run_index, n_rows in enumerate([9, 5]):
        rows = [
            (number, f"<b>hỏi\n{number}</b>", FIVE_WORDS, 648, 0.5)
            for number in range(n_rows)
        ]
        source = write_file(tmp_path / f"{run_index}.parquet", rows, schema)
        result = prepare_chat_files(
            spark, source, *paths, periods={"asked.in": "month"}
        )

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(prepare, "write_messages", die)
        prepare_chat_files(spark, str(tmp_path / "0.parquet"), *paths)

    train_path, val_path, csv_path = paths
    assert (
        spark.read.json(train_path).count(),
        spark.read.json(val_path, recursiveFileLookup=True).count(),
    ) == (4, 1)
    [val_row] = result.pairs.where("split = 'val'").collect()
    contents = {
        "system": SYSTEM_PROMPT,
        "user": f"hỏi {val_row.row_id}",
        "assistant": FIVE_WORDS,
    }
    assert json.loads(read_json_lines(val_path)[0]) == {
        "messages": [{"role": r, "content": c} for r, c in contents.items()]
    }
    assert FIVE_WORDS in read_json_lines(val_path)[0]
    lines = {
        line
        for path in Path(csv_path).glob("*.csv")
        for line in path.read_text("utf-8").splitlines()
    }
    expected_records = {
        f"{number},hỏi {number},{FIVE_WORDS},2024-01,0.5" for number in range(5)
    }
    assert lines == {f"{BOM}row_id,question,answer,asked.in,a_len", *expected_records}


def test_prompt_files_contain_lightly_cleaned_strings(spark, tmp_path):
    source = write_file(
        tmp_path / "raw.parquet",
        [(1, "<b>hỏ\ni</b> ", f"<p>{FIVE_WORDS}</p>")],
        RAW_SCHEMA,
    )
    folders = prepare_prompt_files(
        spark, source, str(tmp_path / "train"), str(tmp_path / "val")
    ).folders
    assert read_json_lines(folders["train"]) == []
    assert read_json_lines(folders["val"]) == [
        f'{{"prompt":"<b>hỏi</b>","response":"{FIVE_WORDS}"}}'
    ]


def test_preparation_fails_early_on_missing_paths_and_columns(spark, tmp_path):
    with pytest.raises(ValueError, match="train_path, val_path"):
        prepare_chat_files(spark, "raw", None, " ", "csv")
    source = write_file(tmp_path / "raw.parquet", [("q",)], "question string")
    with pytest.raises(ValueError, match="missing column: answer"):
        prepare_chat_files(spark, source, "train", "val", "csv")


@pytest.mark.parametrize(
    ("query", "statement", "key"),
    [
        (datasets.build_sft_dataset, datasets_sql.CSV_EXAMPLES, "record_id"),
        (datasets.raw_to_shards, datasets_sql.PREPARED_EXAMPLES, "row_id"),
    ],
    ids=["from CSV", "from raw pairs"],
)
def test_packed_datasets_contain_each_example_exactly_once(
    spark, data_dir, as_if_huge, query, statement, key
):
    rows = query(spark, data_dir).toArrow().to_pylist()
    assert_same_rows(
        without(rows, "split", "pack_id", "pack_offset"),
        run_duckdb_query(data_dir, statement),
    )
    assert_three_way_split(rows)
    assert_tightly_packed(rows, key)


def test_labelled_dataset_matches_reference_sql(spark, data_dir):
    rows = datasets.build_masked_dataset(spark, data_dir).toArrow().to_pylist()
    assert_same_rows(
        without(rows, "split"),
        run_duckdb_query(data_dir, datasets_sql.LABELLED_EXAMPLES),
    )
    assert_three_way_split(rows)


def test_packed_dataset_from_csv_writes_text_packs_and_quarantine(spark, tmp_path):
    (tmp_path / "pairs.csv").write_text(
        f'{BOM}question,answer\nq,"a\nb"\nq,\nq,"cut', "utf-8"
    )
    paths = str(tmp_path / "pairs.csv"), str(tmp_path / "out")
    dataset = dataset_jobs.build_packed_dataset(
        spark, *paths, CHAR_TOKENIZER, MINIMAL_SETTINGS
    )
    text = "[system];[user]q;[assistant]a\nb;"
    [line] = read_json_lines(f"{dataset.folder}/text/split=test")
    assert json.loads(line) == {"question": "q", "answer": "a\nb", "text": text}
    input_ids = [CHAR_TOKENIZER.ids.get(character, 1) for character in text]
    assert to_sorted_tuples(dataset.packs, "split", "seq_lengths", "input_ids") == [
        ("test", [len(text)], input_ids)
    ]
    assert to_sorted_tuples(
        spark.read.parquet(f"{dataset.folder}/quarantine"), "raw_text"
    ) == [("q,",), ('q,"cut',)]


def test_packing_tokenizes_pairs_in_bounded_batches(spark, tmp_path):
    records = [
        (record_id, "pairs.csv", f"{'Q' * record_id},{'A' * 20_000}")
        for record_id in range(1, 151)
    ]
    source = write_file(tmp_path / "records.parquet", records, SCHEMAS["csv_records"])
    tokenizer = make_memory_limited_tokenizer(CHAR_TOKENIZER.ids)
    dataset = dataset_jobs.build_packed_dataset(
        spark, source, str(tmp_path / "out"), tokenizer, MINIMAL_SETTINGS
    )
    texts = {
        record_id: f"[system];[user]{'Q' * record_id};[assistant]".ljust(200, "A")
        for record_id, *_ in records
    }
    expected = [([record_id], list(text.encode())) for record_id, text in texts.items()]
    assert to_sorted_tuples(dataset.packs, "example_ids", "input_ids") == expected


def test_labelled_dataset_generates_missing_pair_ids(spark, tmp_path):
    (tmp_path / "in").mkdir()
    for split, answers in {"train": ["a", "a", None], "test": ["b"]}.items():
        lines = [json.dumps({"question": "q", "answer": answer}) for answer in answers]
        (tmp_path / "in" / f"{split}.jsonl").write_text("\n".join(lines))
    folder = dataset_jobs.build_labelled_dataset(
        spark,
        str(tmp_path / "in"),
        str(tmp_path / "out"),
        CHAR_TOKENIZER,
        MINIMAL_SETTINGS,
    )
    rows = spark.read.parquet(folder).collect()
    assert sorted(row.pair_id for row in rows) == [0, 1, 2]
    assert sorted(
        bytes(label for label in row.labels if label != -100) for row in rows
    ) == [b"a;", b"a;", b"b;"]


def test_restart_reuses_completed_stages_and_changes_rerun_downstream_stages(
    spark, tmp_path, monkeypatch
):
    write_file(
        tmp_path / "raw" / "0.parquet",
        [(row_id, f"q{row_id}", FIVE_WORDS) for row_id in range(12)],
        RAW_SCHEMA,
    )
    clean_output = VersionedOutput(spark, str(tmp_path / "out" / "clean"))

    def run_job(dataset_settings=MINIMAL_SETTINGS):
        return dataset_jobs.build_shards_from_raw(
            spark,
            f"{tmp_path}/raw",
            f"{tmp_path}/out",
            CHAR_TOKENIZER,
            dataset_settings,
        )

    def read_example_ids(folder):
        return sorted(
            key
            for (keys,) in to_sorted_tuples(read_packs(spark, folder), "example_ids")
            for key in keys
        )

    def write_then_fail(df, folder, partition_by):
        df.write.parquet(folder, partitionBy=partition_by)
        raise InterruptedError(folder)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError) as exc_info:
        patch.setattr(dataset_jobs, "write_parquet", write_then_fail)
        run_job()
    shards_path = run_job()
    assert read_example_ids(shards_path) == list(range(12))
    assert to_sorted_tuples(read_packs(spark, shards_path)) == to_sorted_tuples(
        read_packs(spark, str(exc_info.value))
    )
    assert VersionedOutput(spark, run_job()).latest().number == 1
    assert VersionedOutput(spark, run_job(DatasetSettings(seed=1))).latest().number == 2
    assert clean_output.latest().number == 1

    write_file(
        tmp_path / "raw" / "1.parquet",
        [(12, "new", FIVE_WORDS), (13, "<emptied>", FIVE_WORDS)],
        RAW_SCHEMA,
    )
    assert read_example_ids(run_job()) == list(range(13))


def test_delivery_merge_is_order_independent_and_idempotent(spark, tmp_path):
    later_df = frame(spark, [(5, "q", "late"), (6, "other", FIVE_WORDS)], RAW_SCHEMA)
    earlier_df = frame(
        spark,
        [(1, "q", None), (2, "q", f"<p>{FIVE_WORDS}</p>"), (7, "other", "no")],
        RAW_SCHEMA,
    )
    merge_results = [
        PreparedTable(spark, str(tmp_path)).merge(*delivery)
        for delivery in [("b", later_df), ("a", earlier_df), ("b", later_df)]
    ]
    assert merge_results == [True, True, False]
    actual = to_sorted_tuples(
        PreparedTable(spark, str(tmp_path)).read(),
        "row_id",
        "answer",
        "n_seen",
        "passes",
    )
    assert actual == [(2, FIVE_WORDS, 2, True), (6, FIVE_WORDS, 2, True)]


def test_metrics_report_writes_train_eval_and_combined_series(spark, tmp_path):
    log_df = frame(
        spark,
        [(1, 1, 10, None, 2.0, None), (2, 1, 10, None, 2.0, 3.0)],
        SCHEMAS["train_log"],
    )
    folder = report_metrics(log_df, str(tmp_path))
    for name, values in {
        "train_loss": [(2.0,)],
        "eval_loss": [(3.0,)],
        "combined": [(2.0,), (3.0,)],
    }.items():
        assert (
            to_sorted_tuples(read_series(spark, f"{folder}/{name}"), "value") == values
        )


def test_backfill_is_idempotent_and_malformed_states_are_quarantined(spark, tmp_path):
    state_json = (
        '{"log_history": [{"step": 2, "eval_loss": 5}, {"step": 3, "loss": 6}]}'
    )
    states_df = frame(
        spark,
        [(1, 1, NOON, state_json), (2, 1, NOON, state_json[:-1])],
        SCHEMAS["trainer_states"],
    )
    entries_df = log_from_states(states_df, str(tmp_path / "bad"))
    quarantine_df = spark.read.parquet(str(tmp_path / "bad"))
    assert to_sorted_tuples(quarantine_df, "state_json") == [(state_json[:-1],)]

    table = CurveTable(spark, str(tmp_path / "curves"))
    for _ in range(2):
        table.add_log(
            frame(
                spark,
                [(step, 1, step, None, 1.0, None) for step in (1, 2)],
                SCHEMAS["train_log"],
            )
        )
        table.backfill(entries_df)
        assert to_sorted_tuples(table.read()) == [
            (1, 1, 1, None, "log"),
            (1, 2, 1, 5, "both"),
            (1, 3, 6, None, "state"),
        ]


def test_add_log_upserts_latest_record_per_step(spark, tmp_path):
    table = CurveTable(spark, str(tmp_path))
    table.add_log(
        frame(
            spark,
            [(5, 1, 1, None, 1.0, None), (6, 1, 2, None, 2.0, None)],
            SCHEMAS["train_log"],
        )
    )
    updates = [
        (4, 1, 1, None, 9.0, None),
        (7, 1, 2, None, 3.0, None),
        (8, 1, 3, None, None, 4.0),
    ]
    table.add_log(frame(spark, updates, SCHEMAS["train_log"]))
    assert to_sorted_tuples(table.read()) == [
        (1, 1, 1, None, "log"),
        (1, 2, 3, None, "log"),
        (1, 3, None, 4, "log"),
    ]


def test_incremental_merge_ingests_new_files_and_reads_only_affected_buckets(
    spark, tmp_path
):
    table = PreparedTable(spark, str(tmp_path / "table"))
    inbox = tmp_path / "my inbox"
    write_file(
        inbox / "0.parquet",
        [(row_id, f"q{row_id}", FIVE_WORDS) for row_id in range(200)],
        RAW_SCHEMA,
    )
    with settings(spark, {BUCKET_BYTES: 500}):
        assert table.merge_files(str(inbox)) == 1
    write_file(inbox / "1.parquet", [(-1, "q7", "earlier")], RAW_SCHEMA)
    with unreadable(find_files_without_values(tmp_path / "table", "question", "q7")):
        assert [table.merge_files(str(inbox)) for _ in range(2)] == [1, 0]
    assert to_sorted_tuples(table.read(), "row_id", "n_seen") == [
        (-1, 2),
        *[(n, 1) for n in range(200) if n != 7],
    ]


@pytest.mark.parametrize(
    ("job", "path", "file_format"),
    [
        ("packed", "text", "json"),
        ("labelled", "", "parquet"),
        ("metrics", "combined", "parquet"),
    ],
)
def test_standard_spark_reader_sees_only_last_successful_run(
    spark, tmp_path, job, path, file_format
):
    output_path = str(tmp_path / "out")
    schema = "pair_id bigint, question string, answer string"

    def run_job(ids, tokenizer=CHAR_TOKENIZER):
        source = tmp_path / f"in-{ids[0]}"
        if job == "packed":
            source.write_text("question,answer\n" + "q,a\n" * len(ids))
            dataset_jobs.build_packed_dataset(
                spark, str(source), output_path, tokenizer, MINIMAL_SETTINGS
            )
        elif job == "labelled":
            write_file(
                source / "train.parquet", [(key, "q", "a") for key in ids], schema
            )
            dataset_jobs.build_labelled_dataset(
                spark, str(source), output_path, tokenizer, MINIMAL_SETTINGS, "parquet"
            )
        else:
            log_df = frame(
                spark,
                [(key, 1, key, None, 2.0, None) for key in ids],
                SCHEMAS["train_log"],
            )
            report_metrics(
                log_df if tokenizer else log_df.where("assert_true(step < 0) IS NULL"),
                output_path,
            )

    run_job([1, 2, 3, 4, 5])
    run_job([6, 7])
    with pytest.raises(Exception, match="NoneType|is not true"):
        run_job([8], tokenizer=None)
    assert spark.read.load(f"{output_path}/{path}", file_format).count() == 2


def test_partially_missing_pair_ids_raise_error(spark, tmp_path):
    lines = [
        json.dumps({"pair_id": pair_id, "question": "q", "answer": "a"})
        for pair_id in (100, None)
    ]
    (tmp_path / "train.jsonl").write_text("\n".join(lines))
    with pytest.raises(ValueError, match="others have none"):
        dataset_jobs.build_labelled_dataset(
            spark,
            str(tmp_path),
            str(tmp_path / "out"),
            CHAR_TOKENIZER,
            MINIMAL_SETTINGS,
        )


def test_pandas_periods_are_automatically_exported_as_strings(spark, tmp_path):
    periods = {freq: pd.PeriodIndex(["2024-05-31"], freq=freq) for freq in "DMQY"}
    pairs_pdf = pd.DataFrame(
        {"row_id": [1], "question": "q", "answer": FIVE_WORDS, "number": 648, **periods}
    )
    pairs_pdf.to_parquet(tmp_path / "raw.parquet")
    result = prepare_chat_files(
        spark,
        *[str(tmp_path / name) for name in ("raw.parquet", "train", "val", "csv")],
    )
    assert to_sorted_tuples(result.pairs, "number", *periods) == [
        ("648", "2024-05-31", "2024-05", "2024Q2", "2024")
    ]


def test_batching_pads_labelled_rows_and_preserves_their_values(spark, data_dir):
    labelled_by_id = {
        row.pair_id: row
        for row in datasets.build_masked_dataset(spark, data_dir).collect()
    }
    batches = defaultdict(list)
    for row in datasets.build_masked_batches(spark, data_dir).collect():
        batches[row.split, row.batch_no].append(row)
    for (split, batch_no), rows in batches.items():
        max_length = max(len(labelled_by_id[row.pair_id].input_ids) for row in rows)
        for row in rows:
            _, expected_split, ids, mask, labels, _ = labelled_by_id[row.pair_id]
            n_pads = max_length - len(ids)
            step = batch_no // 4 + 1 if split == "train" else None
            padded_arrays = (
                ids + [0] * n_pads,
                mask + [0] * n_pads,
                labels + [-100] * n_pads,
            )
            assert row[1:] == (
                expected_split,
                batch_no,
                step,
                *padded_arrays,
                len(ids),
                len(labels) - labels.count(-100),
            )
    for split in ("train", "val", "test"):
        id_ordered_batches = list(
            batched(
                sorted(
                    pair_id
                    for pair_id, row in labelled_by_id.items()
                    if row.split == split
                ),
                2,
            )
        )
        actual = [
            tuple(sorted(row.pair_id for row in batches[split, index]))
            for index in range(len(id_ordered_batches))
        ]
        assert list(map(len, actual)) == list(map(len, id_ordered_batches))
        assert (actual == id_ordered_batches) == (split != "train")


def test_batch_files_can_be_read_in_order(spark, tmp_path, as_if_huge):
    rows = [(pair_id, "q", "a" * pair_id) for pair_id in range(60)]
    source = write_file(
        tmp_path / "train.parquet",
        rows,
        "pair_id bigint, question string, answer string",
    )
    dataset_jobs.build_labelled_batches(
        spark,
        source,
        str(tmp_path / "out"),
        CHAR_TOKENIZER,
        MINIMAL_SETTINGS,
        "parquet",
    )
    batch_nos_per_file = [
        pq.read_table(file)["batch_no"].to_pylist()
        for file in sorted(tmp_path.glob("out/split=train/*.parquet"))
    ]
    assert len(batch_nos_per_file) > 1 and all(
        len(batch_nos) % 2 == 0 for batch_nos in batch_nos_per_file[:-1]
    )
    assert sum(batch_nos_per_file, []) == [index // 2 for index in range(44)]
