"""Tests comparing readers and writers with Python's standard parsers. Malformed records are synthetic."""

import codecs
import csv
import io
import json
import math
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from tests import brute_force
from tests.helpers import (
    assert_same_rows,
    frame,
    get_physical_plan,
    settings,
    run_duckdb_query,
    to_sorted_tuples,
    write_file,
)
from tests.odd_rows import BOM, NOON
from tuneloom.operators.mapping import apply_to_rows, apply_to_values
from tuneloom.queries import cleaning, files, files_sql
from tuneloom.sources.csv import read_csv, write_csv
from tuneloom.sources.csv_records import (
    check_csv_files,
    parse_records,
    read_parsed_records,
    read_raw_records,
    rejected_records,
)
from tuneloom.sources.dataset_folder import read_dataset_folder
from tuneloom.sources.parquet import read_raw_pairs, repartition_if_needed
from tuneloom.sources.tables import SCHEMAS
from tuneloom.sources.trainer_states import parse_states

PAIR_SCHEMA = "question string, answer string"


def generate_edge_case_texts(n_texts, seed):
    rng, fragments = random.Random(seed), [
        *'"",,\n\n\r \t\\#aế😀\0',
        BOM,
        "NA",
        "\r\n",
        "\x85",
        "\x1a",
    ]
    return ["".join(rng.choices(fragments, k=rng.randrange(7))) for _ in range(n_texts)]


def test_csv_output_round_trips_through_spark_and_python(spark, tmp_path):
    rows = list(
        zip(
            range(3000),
            generate_edge_case_texts(3000, 1),
            generate_edge_case_texts(2999, 2) + [None],
        )
    )
    write_csv(
        frame(spark, rows, f"id int, {PAIR_SCHEMA}").repartition(2),
        str(tmp_path / "csv"),
    )
    actual = to_sorted_tuples(
        read_csv(spark, str(tmp_path / "csv"), f"id int, {PAIR_SCHEMA}")
    )
    assert actual == [
        (key, question or None, answer or None) for key, question, answer in rows
    ]

    parsed_rows = []
    for path in (tmp_path / "csv").glob("*.csv"):
        assert path.read_bytes().startswith(codecs.BOM_UTF8 + b"id,question,answer\n")
        parsed_rows += list(
            csv.reader(io.StringIO(path.read_bytes().decode(), newline=""), strict=True)
        )[1:]
    assert sorted(parsed_rows) == sorted(
        [str(key), question, answer or ""] for key, question, answer in rows
    )


def test_csv_records_are_parsed_across_partition_boundaries(
    spark, tmp_path, as_if_huge
):
    rows = list(zip(generate_edge_case_texts(400, 3), generate_edge_case_texts(400, 4)))
    file_specs = {
        "a b.csv": (rows[:200], csv.QUOTE_ALL),
        "b.csv": (rows[200:], csv.QUOTE_MINIMAL),
    }
    for name, (file_rows, quoting) in file_specs.items():
        with open(tmp_path / name, "w", encoding="utf-8-sig", newline="") as file:
            csv.writer(file, quoting=quoting).writerows(
                [("question", "answer"), *file_rows]
            )
    (tmp_path / "c.csv").write_text(
        'question,answer\n5" nail,x\n\nq,"two\nlines"\nq,"cut\noff'
    )

    with settings(spark, {"spark.sql.files.maxPartitionBytes": 1000}):
        actual = to_sorted_tuples(
            parse_records(read_raw_records(spark, str(tmp_path)).filter("line_no > 1"))
        )
    assert [row[5:] for row in actual[:400]] == [
        (question or None, answer or None) for question, answer in rows
    ]
    assert [actual[index][:3] for index in (0, 200)] == [
        (2, "a b.csv", 2),
        (2**40 + 2, "b.csv", 2),
    ]
    last_file_records = [
        (2, '5" nail,x', "bad"),
        (4, 'q,"two\nlines"', "ok"),
        (6, 'q,"cut', "bad"),
        (7, "off", "bad"),
    ]
    assert [row[2:5] for row in actual[400:]] == last_file_records


def test_csv_with_random_quoting_matches_sequential_parser(spark, tmp_path, as_if_huge):
    rng = random.Random(6)
    fragments = [*'""",,\n\n\naa', "\r\n", '"\n', ',"', "\r", BOM, "question,answer\n"]
    contents = {
        f"{n}.csv": "".join(rng.choices(fragments, k=20_000 if n == 0 else 30)) + "\n"
        for n in range(10)
    }
    (tmp_path / "in").mkdir()
    for name, content in contents.items():
        (tmp_path / "in" / name).write_bytes(content.encode())
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 5000}):
        actual = to_sorted_tuples(
            check_csv_files(spark, f"{tmp_path}/in", f"{tmp_path}/bad").drop(
                "record_id"
            )
        )
    assert actual == [
        (name, *row)
        for name, content in contents.items()
        for row in brute_force.csv_records(content)
    ]


def test_csv_reader_rejects_only_truncated_line_and_ignores_readme(spark, tmp_path):
    (tmp_path / "pairs.csv").write_text('question,answer\nq,"cut\n' + "q,a\n" * 1000)
    (tmp_path / "README.md").write_text("# Pairs\n")
    parsed_df = read_parsed_records(spark, str(tmp_path))
    assert parsed_df.filter("status = 'ok'").count() == 1000
    assert to_sorted_tuples(
        rejected_records(parsed_df), "file_name", "line_no", "raw_text"
    ) == [("pairs.csv", 2, 'q,"cut')]


def test_csv_columns_are_resolved_by_header(spark, tmp_path):
    (tmp_path / "pairs.csv").write_text(
        f'{BOM}answer,id,question\na,1,"q,"\n,2,q\na,3\n', "utf-8"
    )
    parsed_df = read_parsed_records(spark, str(tmp_path / "pairs.csv"))
    assert to_sorted_tuples(parsed_df, "record_id", "question", "answer") == [
        (2, "q,", "a"),
        (3, "q", None),
        (4, None, None),
    ]
    expected_rejected = [
        (3, "pairs.csv", 3, ",2,q", "incomplete"),
        (4, "pairs.csv", 4, "a,3", "bad"),
    ]
    assert to_sorted_tuples(rejected_records(parsed_df)) == expected_rejected


def test_mismatched_csv_headers_raise_error(spark, tmp_path):
    (tmp_path / "swapped.csv").write_text("answer,question\na,q\n")
    (tmp_path / "pairs.csv").write_text("question,answer\nq,a\nq,a\n")
    with pytest.raises(
        Exception, match="expected the header question,answer in swapped.csv"
    ):
        read_parsed_records(spark, str(tmp_path))


def test_csv_dataset_folder_resolves_columns_by_name(spark, tmp_path):
    (tmp_path / "train.csv").write_text(
        f'{BOM}answer,topic,question\n"a\nb",t,q\n', "utf-8"
    )
    assert to_sorted_tuples(
        read_dataset_folder(spark, str(tmp_path), file_format="csv")
    ) == [(None, "q", "a\nb", "train")]


def test_splits_are_inferred_from_common_folder_layouts(spark, tmp_path):
    root = tmp_path / "my data"
    split_by_path = {
        "train.jsonl": "train",
        "data/dev-00001-of-00002.json": "dev",
        "test/deep/0.json": "test",
        "v1.2.json": "v1.2",
    }
    for pair_id, name in enumerate([*split_by_path, "README.md"]):
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_text(
            json.dumps({"pair_id": pair_id, "question": "q", "answer": "a"})
        )
    assert to_sorted_tuples(
        read_dataset_folder(spark, str(root)), "pair_id", "split_name"
    ) == list(enumerate(split_by_path.values()))


def test_missing_row_ids_are_assigned_in_file_order(spark, tmp_path):
    for name, questions in {"b": "de", "a!": "c", "a z": "ab", "a+": ""}.items():
        write_file(
            tmp_path / f"{name}.parquet",
            [(question, None) for question in questions],
            PAIR_SCHEMA,
        )
    assert to_sorted_tuples(
        read_raw_pairs(spark, str(tmp_path)), "row_id", "question"
    ) == list(enumerate("abcde"))


@pytest.mark.parametrize(
    ("n_rows", "group_rows", "shuffled"),
    [(9, 9, False), (3000, 3000, True), (3000, 500, False)],
)
def test_repartitions_only_large_scans_with_too_few_row_groups(
    spark, tmp_path, n_rows, group_rows, shuffled
):
    path = tmp_path / "100% noise.parquet"
    pq.write_table(
        pa.table({"noise": [random.randbytes(1000) for _ in range(n_rows)]}),
        path,
        group_rows,
    )
    assert (
        "Exchange"
        in get_physical_plan(repartition_if_needed(spark.read.parquet(str(path))))
    ) == shuffled


def test_raw_pairs_are_read_unchanged_and_can_be_cast_to_strings(spark, tmp_path):
    rows = [(9, "q", None, "", -1, 1e7, NOON), (10, None, "a", "t", None, None, None)]
    write_file(tmp_path / "qa_pairs.parquet", rows, SCHEMAS["qa_pairs"])
    assert [
        tuple(row.values())
        for row in files.scan_parquet(spark, str(tmp_path)).toArrow().to_pylist()
    ] == rows
    assert to_sorted_tuples(cleaning.columns_as_text(spark, str(tmp_path))) == [
        (9, "q", None, "", "-1", "1.0E7", "2025-01-31 12:00:00+00:00"),
        (10, None, "a", "t", None, None, None),
    ]


def test_filters_and_projections_are_pushed_down(spark, data_dir):
    assert "PushedFilters: [IsNotNull(" in get_physical_plan(
        cleaning.complete_rows(spark, data_dir)
    )
    assert "ReadSchema: struct<row_id:bigint,answer:string>" in get_physical_plan(
        cleaning.answers_without_tags(spark, data_dir)
    )


def test_exported_splits_contain_every_pair(spark, data_dir):
    exported_df = files.export_splits(spark, data_dir)
    assert_same_rows(
        exported_df.drop("split"), run_duckdb_query(data_dir, files_sql.EXPORTED_TEXTS)
    )
    assert set(to_sorted_tuples(exported_df, "split")) == {
        ("train",),
        ("val",),
        ("test",),
    }


def test_parse_states_accepts_only_well_formed_json_matching_schema(spark):
    def make_state_json(entry):
        return f'{{"log_history": [{{"step": 1}}, {entry}]}}'

    valid_states = [
        make_state_json('{"step": 2, "loss": -Infinity, "eval_loss": NaN}'),
        make_state_json(
            '{"step": -2, "loss": null, "eval_loss": 3, "note": "NaN", "level": "INFO \\" +Infinity"}'
        ),
        ' {"problem": 1, "seal": [], "log_history": [], "items": {"step": "x"}}\n',
    ]
    invalid_entries = [
        "null",
        "3",
        "[]",
        "{}",
        '{"step": 2.0}',
        '{"step": "2"}',
        '{"step": null}',
        "{'step': 2}",
    ]
    invalid_losses = [
        '"1.5"',
        '"NaN"',
        '"-Infinity"',
        '""',
        "true",
        "[1]",
        "INF",
        "+Infinity",
        "01",
    ]
    invalid_states = [
        *map(make_state_json, invalid_entries),
        *[make_state_json(f'{{"step": 2, "loss": {loss}}}') for loss in invalid_losses],
        *[
            valid_states[0] + suffix
            for suffix in (" x", "}", "]}", ", {}", valid_states[0])
        ],
        *[valid_states[0][:length] for length in range(len(valid_states[0]))],
        *[
            None,
            "null",
            "{}",
            f"[{valid_states[0]}]",
            '{"log_history": null}',
            '{"log_history": {"step": 1}}',
        ],
    ]
    states_df = frame(
        spark, enumerate(valid_states + invalid_states), "id int, state_json string"
    )
    accepted_rows = to_sorted_tuples(
        parse_states(states_df).filter(col("history").isNotNull())
    )
    assert [text for _, text, _ in accepted_rows] == valid_states
    assert accepted_rows[0][2][1].loss == -math.inf
    assert math.isnan(accepted_rows[0][2][1].eval_loss)


def test_user_defined_functions_can_return_any_declared_type(spark):
    df = frame(spark, [(2**62 + 1, "a b"), (None, None)], "id bigint, text string")
    assert to_sorted_tuples(
        apply_to_values(df, "text", str.split, "array<string>")
    ) == [(None, None), (2**62 + 1, ["a", "b"])]
    assert to_sorted_tuples(
        apply_to_values(df, "text", repr, "string", skip_nulls=False), "text"
    ) == [("'a b'",), ("None",)]
    return_schema = "text boolean, pair struct<a bigint, b double>"
    mapped_df = apply_to_rows(
        df,
        lambda row: {"text": bool(row["text"]), "pair": (row["id"], 0.5)},
        return_schema,
    )
    assert to_sorted_tuples(mapped_df) == [
        (None, False, (None, 0.5)),
        (2**62 + 1, True, (2**62 + 1, 0.5)),
    ]
