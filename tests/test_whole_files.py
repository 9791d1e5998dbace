"""Tests for writing named files from multiple tasks, including task retries and non-local file systems."""

import random

import pytest

from tests.helpers import fail_first_attempt, frame
from tuneloom.runtime import files
from tuneloom.sources.whole_files import write_binary_files, write_line_files

LINES_SCHEMA = "file string, place long, line string"


def test_large_file_is_range_partitioned_and_merged_in_order(
    spark, tmp_path, remote_folder, monkeypatch
):
    rng = random.Random(1)
    join_files = files.join_files
    part_counts = {}
    names = ["all.csv"] * 20 + ["a=b %41+.csv", "007"]
    rows = [
        (rng.choice(names), pos, rng.choice([None, f"é {pos}", f'"{pos}\r\n']))
        for pos in range(-9, 2000)
    ]

    def join_files_spy(spark, parts, target):
        part_counts[target.rpartition("/")[2]] = len(parts)
        join_files(spark, parts, target)

    monkeypatch.setattr(files, "join_files", join_files_spy)
    lines_df = fail_first_attempt(
        frame(spark, rng.sample(rows, len(rows)), LINES_SCHEMA)
    )
    write_line_files(lines_df, remote_folder, "file", "place", "line")
    assert part_counts["all.csv"] >= 7
    expected = {
        name: "".join(
            f"{line or ''}\n" for file, _, line in rows if file == name
        ).encode()
        for name in names
    }
    assert {file.name: file.read_bytes() for file in tmp_path.glob("[!.]*")} == expected


def test_join_files_uses_native_concat_when_supported(spark, tmp_path):
    parts = [tmp_path / name for name in "ba"]
    hadoop_conf = spark._jsc.hadoopConfiguration()
    for part in parts:
        part.write_text(part.name)
    conf_overrides = {
        "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "fs.file.impl.disable.cache": "true",
    }
    try:
        for key, value in conf_overrides.items():
            hadoop_conf.set(key, value)
        files.join_files(spark, list(map(str, parts)), str(tmp_path / "whole"))
    finally:
        for key in conf_overrides:
            hadoop_conf.unset(key)
    assert (tmp_path / "whole").read_text() == "ba"


@pytest.mark.parametrize("name", ["../outside", "..", None])
def test_rejects_path_traversal_and_null_file_names(spark, tmp_path, name):
    with pytest.raises(Exception, match="bad file name"):
        write_line_files(
            frame(spark, [(name, 1, "x")], LINES_SCHEMA),
            str(tmp_path / "out"),
            "file",
            "place",
            "line",
        )
    assert [path.name for path in tmp_path.rglob("*")] == ["out"]


def test_binary_files_preserve_bytes_and_require_terminator(spark, tmp_path):
    contents = [bytes(range(256)) + b"END\n\xffEND", b"END"]
    write_binary_files(
        frame(spark, zip(contents), "content binary"), str(tmp_path), "bin", "END"
    )
    assert [file.read_bytes() for file in sorted(tmp_path.glob("[!.]*"))] == contents
    with pytest.raises(Exception, match="does not end in"):
        write_binary_files(
            frame(spark, [(b"EN",)], "content binary"),
            str(tmp_path / "other"),
            "bin",
            "END",
        )
