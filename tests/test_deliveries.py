"""Tests for idempotent ingestion of redelivered files, using synthetic question-answer pairs."""

import os
from collections import Counter
from datetime import UTC, datetime

import pyarrow.parquet as pq
import pytest

from tests.helpers import arrow_table, frame, to_sorted_tuples, unreadable, write_file
from tuneloom.plans.deliveries import PreparedTable
from tuneloom.sources.versions import VersionedOutput

RAW_SCHEMA = "row_id bigint, question string, answer string"
ROWS = [
    (number, "popular" if number % 3 == 0 else f"q{number % 7}", f"a{number}")
    for number in range(30)
]


def expected(rows: list[tuple]) -> list[tuple]:
    counts = Counter(row[1] for row in rows)
    first_rows = {row[1]: row for row in sorted(rows, reverse=True)}
    return sorted((*row, counts[question]) for question, row in first_rows.items())


def stored(table: PreparedTable) -> list[tuple]:
    return to_sorted_tuples(table.read(), "row_id", "question", "answer", "n_seen")


def test_merge_skips_redelivered_rows_and_adds_appended_rows(spark, tmp_path):
    table = PreparedTable(spark, str(tmp_path / "table"))
    inbox = tmp_path / "inbox"
    touched_path = write_file(inbox / "a.parquet", ROWS[:10], RAW_SCHEMA)
    renamed_path = write_file(inbox / "b.parquet", ROWS[10:20], RAW_SCHEMA)
    assert table.merge_files(str(inbox)) == 2

    os.utime(touched_path, (1, 1))
    os.rename(renamed_path, inbox / "b [1] 100%+.parquet")
    pq.write_table(
        arrow_table(ROWS[15:5:-1], RAW_SCHEMA),
        inbox / "cut anew.parquet",
        compression="gzip",
    )
    write_file(inbox / "later" / "empty.parquet", [], RAW_SCHEMA)
    assert (table.merge_files(str(inbox)), stored(table)) == (0, expected(ROWS[:20]))

    write_file(
        inbox / "a.parquet",
        ROWS[:10] + ROWS[20:] + [(99, "incomplete", None)],
        RAW_SCHEMA,
    )
    with unreadable([inbox / "cut anew.parquet"]):
        assert (table.merge_files(str(inbox)), stored(table)) == (1, expected(ROWS))
    new_row_counts = [
        (name.rpartition("/")[2], n_rows)
        for name, n_rows in to_sorted_tuples(table.deliveries())
    ]
    assert [entry for entry in new_row_counts if entry[1]] == [
        ("a.parquet", 10),
        ("a.parquet", 10),
        ("b.parquet", 10),
    ]
    assert len(new_row_counts) == 7


def test_restart_resumes_from_last_commit_and_deduplicates_copied_files(
    spark, as_if_huge, tmp_path, remote_folder, monkeypatch
):
    table = PreparedTable(spark, f"{remote_folder}/table")
    original_commit = VersionedOutput.commit
    for name, rows in {"a": ROWS[10:], "a copy": ROWS[10:], "b": ROWS[:15]}.items():
        write_file(tmp_path / "inbox" / f"{name}.parquet", rows, RAW_SCHEMA)

    def fail_on_second_commit(self, base_version, *args, **metadata):
        if base_version.number:
            raise InterruptedError
        return original_commit(self, base_version, *args, **metadata)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(VersionedOutput, "commit", fail_on_second_commit)
        table.merge_files(f"{remote_folder}/inbox", files_per_commit=2)
    assert stored(table) == expected(ROWS[10:])
    assert (table.merge_files(f"{remote_folder}/inbox"), stored(table)) == (
        1,
        expected(ROWS),
    )


def test_monthly_merge_adds_late_arriving_rows_and_renamed_delivery_adds_no_duplicates(
    spark, tmp_path
):
    table = PreparedTable(spark, str(tmp_path))
    january = datetime(2025, 1, 31, 23, tzinfo=UTC)
    for rows in (ROWS[5:], ROWS[5:], ROWS):
        table.merge_by_month(
            frame(
                spark,
                [(*row, january) for row in rows],
                f"{RAW_SCHEMA}, collected_at timestamp",
            )
        )
    assert not table.merge(
        "sent again", frame(spark, ROWS, RAW_SCHEMA.replace("bigint", "int"))
    )
    assert stored(table) == expected(ROWS)
    assert to_sorted_tuples(table.deliveries()) == [
        ("2025-01", 5),
        ("2025-01", 25),
        ("sent again", 0),
    ]
