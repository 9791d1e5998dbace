"""Test versioned outputs, keyed tables and the scratch folder, including recovery from writer failures."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from tests.helpers import frame, settings, to_sorted_tuples
from tuneloom.runtime import files
from tuneloom.runtime.scratch import scratch_path, get_shared_folder
from tuneloom.runtime.session import BUCKET_BYTES
from tuneloom.sources.keyed_table import (
    TableChange,
    KeyedTable,
    commit_changes_atomically,
)
from tuneloom.sources.versions import VersionedOutput


def note(text):
    def write(folder):
        Path(folder).mkdir(parents=True)
        Path(folder, "note").write_text(text)
        if text == "half":
            raise InterruptedError

    return write


def test_rerun_replaces_output_only_on_success(spark, tmp_path):
    (tmp_path / "valuable.txt").write_text("not written by the library")
    output = VersionedOutput(spark, str(tmp_path))
    assert {output.publish(note(f"run {n}")) for n in range(6)} == {str(tmp_path)}
    with pytest.raises(InterruptedError):
        output.publish(note("half"))
    assert (tmp_path / "note").read_text() == "run 5"
    assert [Path(folder, "note").read_text() for folder in output.stale_folders()] == [
        f"run {n}" for n in range(5)
    ]
    assert sorted(path.name for path in tmp_path.glob("[!_]*")) == [
        "note",
        "valuable.txt",
    ]


def test_publish_does_not_overwrite_unmanaged_files(spark, tmp_path):
    (tmp_path / "note").write_text("mine")
    with pytest.raises(FileExistsError, match="no job here wrote"):
        VersionedOutput(spark, str(tmp_path)).publish(note("theirs"))
    assert (tmp_path / "note").read_text() == "mine"


@pytest.mark.parametrize("n_renames", [0, 1])
def test_next_publish_completes_interrupted_renames(
    spark, tmp_path, monkeypatch, n_renames
):
    output = VersionedOutput(spark, str(tmp_path))
    output.publish(note("first"))
    allowed_moves = iter([files.move] * n_renames)
    with monkeypatch.context() as patch, pytest.raises(StopIteration):
        patch.setattr(files, "move", lambda *args: next(allowed_moves)(*args))
        output.publish(note("second"), "inputs")
    output.publish(note("half"), "inputs")
    assert (tmp_path / "note").read_text() == "second"


def test_output_is_reused_only_when_fingerprint_matches(spark, tmp_path):
    output = VersionedOutput(spark, str(tmp_path))
    for text, fingerprint, expected in [
        ("first", "a", "first"),
        ("half", "a", "first"),
        ("second", "b", "second"),
    ]:
        assert (
            Path(output.publish(note(text), fingerprint), "note").read_text()
            == expected
        )


def test_rejects_commit_based_on_stale_version(spark, tmp_path):
    output = VersionedOutput(spark, str(tmp_path))
    base_version = output.latest()
    output.commit(base_version, ["winner"])
    with pytest.raises(FileExistsError):
        output.commit(base_version, ["loser"])
    assert output.latest().folders == ["winner"]


def test_layer_compaction_keeps_latest_row_per_key(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "key string, n int", ["key"], fan_in=2)
    expected = {}
    batches = KeyedTable(
        spark, str(tmp_path), "id bigint", ["id"], fan_in=5, name="batches"
    )
    assert to_sorted_tuples(table.read()) == []
    for batch_id, keys in enumerate([["a", None], ["a", "b"], [], [None, "c"], ["b"]]):
        updates = {key: batch_id or None for key in keys}
        updates_df = frame(spark, updates.items(), "key string, n int")
        commit_changes_atomically(
            TableChange(table, updates_df),
            TableChange(batches, spark.range(batch_id, batch_id + 1), all_new=True),
        )
        expected |= updates
    assert dict(to_sorted_tuples(table.read())) == expected
    assert table.read().count() == len(expected)
    assert to_sorted_tuples(batches.read()) == [(batch_id,) for batch_id in range(5)]
    assert len(table.output.latest().folders) == 2 + 1


def test_large_layer_is_stored_only_in_bucketed_form(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id bigint", ["id"])
    with settings(spark, {BUCKET_BYTES: 1000}):
        table.append(spark.range(1000))
    assert {
        file.parent.name.partition("=")[0] for file in tmp_path.rglob("*.parquet")
    } == {"key_bucket"}
    assert (table.read().count(), table.output.stale_folders()) == (1000, [])


def test_failed_upsert_leaves_tables_unchanged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id bigint, n int", ["id"])
    table.upsert(spark.range(2).withColumn("n", lit(1)))
    failing_df = spark.range(2).withColumn(
        "n", when(col("id") == 0, 2).otherwise(raise_error("lost executor"))
    )
    batches = KeyedTable(spark, str(tmp_path), "id bigint", ["id"], name="batches")
    with pytest.raises(Exception, match="lost executor"):
        commit_changes_atomically(
            TableChange(batches, spark.range(1)), TableChange(table, failing_df)
        )
    assert (to_sorted_tuples(table.read()), to_sorted_tuples(batches.read())) == (
        [(0, 1), (1, 1)],
        [],
    )


def test_publish_removes_success_marker_before_file_swap_and_restores_it_after(
    spark, tmp_path, monkeypatch
):
    def make_part_writer(run_label):
        def write(folder):
            Path(folder).mkdir(parents=True)
            for name in ["_SUCCESS", *[f"{i}-{run_label}" for i in range(50)]]:
                Path(folder, name).touch()

        return write

    output = VersionedOutput(spark, str(tmp_path))
    real_move = files.move
    move_log = []
    output.publish(make_part_writer("old"))
    monkeypatch.setattr(
        files,
        "move",
        lambda *args: (
            real_move(*args),
            move_log.append(args[1].rpartition("-")[2][-8:]),
        ),
    )
    output.publish(make_part_writer("new"))
    assert move_log == ["_SUCCESS", *["old"] * 50, *["new"] * 50, "_SUCCESS"]
    assert len(list(tmp_path.glob("*-new"))) == 50 and not list(tmp_path.glob("*-old"))


def test_scratch_path_is_under_shared_folder(spark):
    assert (
        get_shared_folder(spark).removeprefix("file:")
        in scratch_path(spark, "anything") + "/"
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    def make_cluster_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        get_shared_folder(
            make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_cluster_session({}))
