"""Versioned job outputs that a rerun replaces without deleting anything under the caller's path.

The current files are stored directly in the output path, so any reader can load that path as is. Everything else
is stored in folders that Spark and Arrow ignore::

    train/part-00000-....json
    train/_versions/v000001-3f9c2a1b/part-00000-....json      superseded
    train/_commits/000001.json
    train/_commits/000002.json                                lists the current files

A job writes a new version folder, commits it, and only then swaps the old files for the new ones. A failure before
the commit leaves the previous output unchanged; after a failure during the swap, the next call completes the
renames. `stale_folders` lists what a retention job can delete. Only one writer per path is supported at a time.
"""

import hashlib
import json
import logging
import re
import uuid
from collections.abc import Callable, Collection, Mapping
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, count, xxhash64

from tuneloom.functions.paths import source_file_path
from tuneloom.runtime import files

_FOLDER_NAME = re.compile(r"v(\d{6,})-[0-9a-f]{8}")
_logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Commit:
    """A commit log entry with the names of an output's data folders and the writer's metadata."""

    number: int = 0
    folders: list[str] = field(default_factory=list)
    notes: dict = field(default_factory=dict)


class VersionedOutput:
    """Manages the versions and commit log of the output at `path`."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def latest(self) -> Commit:
        """Return the latest commit, or an empty commit numbered 0 if there is none.

        Commit numbers are contiguous, so an exponential search finds it with few existence checks.
        """
        version, stride = 0, 1
        while stride:
            if files.exists(self.spark, self._commit_file(version + stride)):
                version, stride = version + stride, stride * 2
            else:
                stride //= 2
        if not version:
            return Commit()
        return Commit(
            **json.loads(files.read_bytes(self.spark, self._commit_file(version)))
        )

    def locate(self, folder: str) -> str:
        return f"{self.path}/_versions/{folder}"

    def new_folder(self, base_commit: Commit) -> str:
        """Return a folder name for the next version that is unique across write attempts."""
        return f"v{base_commit.number + 1:06d}-{uuid.uuid4().hex[:8]}"

    def commit(self, base_commit: Commit, folders: list[str], **notes) -> Commit:
        """Commit `folders` as the current version. Fails if another writer has committed since `base_commit`."""
        commit = Commit(base_commit.number + 1, folders, notes)
        files.create_file(
            self.spark,
            self._commit_file(commit.number),
            json.dumps(asdict(commit)).encode(),
        )
        _logger.info("committed version %d of %s", commit.number, self.path)
        return commit

    def publish(
        self, write_fn: Callable[[str], None], fingerprint: str | None = None
    ) -> str:
        """Call `write_fn` on a new folder, promote its contents to the output path, and return that path.

        The write is skipped if the current data was published with the same `fingerprint`.
        """
        self.draft(write_fn, fingerprint)()
        return self.path

    def draft(
        self, write_fn: Callable[[str], None], fingerprint: str | None = None
    ) -> Callable[[], None]:
        """Stage a new version and return a callback that publishes it. Readers see no change until it is called."""
        base_commit = self.latest()
        self._trade_places(base_commit)
        existing = set(files.list_names(self.spark, self.path))
        tracked = base_commit.notes.get("entries", [])
        if (
            fingerprint is not None
            and base_commit.notes.get("fingerprint") == fingerprint
            and existing.issuperset(tracked)
        ):
            return lambda: _logger.info(
                "version %d of %s is up to date", base_commit.number, self.path
            )
        folder = self.new_folder(base_commit)
        write_fn(self.locate(folder))
        entries = files.list_names(self.spark, self.locate(folder))
        if conflicts := existing.intersection(entries).difference(tracked):
            raise FileExistsError(
                f"{self.path} already holds {', '.join(sorted(conflicts))}, which no job here wrote"
            )
        replaced = {
            name: base_commit.folders[-1] for name in tracked if name in existing
        }
        notes = {"fingerprint": fingerprint, "entries": entries, "replaced": replaced}
        return lambda: self._trade_places(self.commit(base_commit, [folder], **notes))

    def stale_folders(self) -> list[str]:
        """List superseded and orphaned data folders, excluding any write in progress."""
        latest = self.latest()
        names = files.list_names(self.spark, self.locate(""))
        versions = {
            name: int(match[1])
            for name in names
            if (match := _FOLDER_NAME.fullmatch(name))
        }
        return [
            self.locate(name)
            for name in versions
            if versions[name] <= latest.number and name not in latest.folders
        ]

    def _trade_places(self, commit: Commit) -> None:
        """Complete a published commit's pending renames. ``_SUCCESS`` is moved out first and moved in last."""
        if "entries" not in commit.notes:
            return
        staging_path = self.locate(commit.folders[-1])
        pending = files.list_names(self.spark, staging_path)
        existing = set(
            files.list_names(self.spark, self.path)
            if pending == commit.notes["entries"]
            else []
        )
        replaced = {
            name: folder
            for name, folder in commit.notes["replaced"].items()
            if name in existing
        }
        for names in _split_success_marker(replaced):
            files.move_all(
                self.spark,
                {f"{self.path}/{n}": f"{self.locate(replaced[n])}/{n}" for n in names},
            )
        for names in reversed(_split_success_marker(pending)):
            files.move_all(
                self.spark,
                {f"{staging_path}/{name}": f"{self.path}/{name}" for name in names},
            )

    def _commit_file(self, version: int) -> str:
        return f"{self.path}/_commits/{version:06d}.json"


def publish(
    df: DataFrame, path: str, write_fn: Callable[[DataFrame, str], None]
) -> str:
    """Replace the output at `path` with `df`, and return that path."""
    return VersionedOutput(df.sparkSession, path).publish(
        lambda folder: write_fn(df, folder)
    )


def publish_outputs(
    spark: SparkSession, writers: Mapping[str, Callable[[str], None]]
) -> None:
    """Replace the outputs at several paths, staging all of them before publishing any."""
    for commit_fn in [
        VersionedOutput(spark, path).draft(write_fn)
        for path, write_fn in writers.items()
    ]:
        commit_fn()


def fingerprint(*parts: object) -> str:
    """Return a SHA-256 digest of plain config values and other fingerprints."""
    return hashlib.sha256(repr(parts).encode()).hexdigest()


def files_fingerprint(spark: SparkSession, path: str) -> str:
    """Hash the names, sizes and modification times of the files at `path` without reading their contents."""
    return fingerprint(
        *list_file_signatures(spark, path).agg(count("*"), bit_xor("stamp")).first()
    )


def list_file_signatures(spark: SparkSession, path: str) -> DataFrame:
    """Return each file's `path` and a hash (`stamp`) of its path, size and modification time."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    signature = xxhash64("path", "length", "modificationTime").alias("stamp")
    return files_df.select(source_file_path().alias("path"), signature)


def _split_success_marker(names: Collection[str]) -> list[list[str]]:
    return [
        [name for name in names if name == "_SUCCESS"],
        [name for name in names if name != "_SUCCESS"],
    ]
