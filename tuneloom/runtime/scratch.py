"""Scratch storage for intermediate results, kept in the cluster's shared folder to survive executor loss."""

import io
import tempfile
import uuid
import zipfile
from pathlib import Path
from weakref import WeakKeyDictionary, WeakSet

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, struct

from tuneloom.runtime import files
from tuneloom.runtime.session import is_local

_session_folders: WeakKeyDictionary[SparkContext, str] = WeakKeyDictionary()
_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a single-machine session may leave it unset."""
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if is_local(spark):
        return tempfile.gettempdir()
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that every executor can reach"
    )


def get_session_folder(spark: SparkSession) -> str:
    """Return this application's subfolder of the shared folder, creating it on first use."""
    sc = spark.sparkContext
    if sc not in _session_folders:
        _session_folders[sc] = files.create_session_folder(
            spark, get_shared_folder(spark)
        )
    return _session_folders[sc]


def scratch_path(spark: SparkSession, prefix: str, folder: str | None = None) -> str:
    """Return a unique path under `folder`, which defaults to the session folder."""
    return f"{folder or get_session_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a narrow DataFrame so that it can be reused without recomputation."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(scratch_path(rows.sparkSession, "checkpoints"))
    return rows.checkpoint()


def stage(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Eagerly materialize a wide DataFrame as Parquet so that later reads benefit from column pruning."""
    path = scratch_path(rows.sparkSession, "stage", folder)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def add_pushdown_barrier(rows: DataFrame) -> DataFrame:
    """Block predicate pushdown with a generator, without changing or materializing the rows.

    Spark pushes a filter below a projection by inlining the projected expressions into it. Expensive
    expressions, such as regexes over full texts, are then evaluated several times per row.
    """
    return rows.select(inline(array(struct("*"))))


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, whether or not it is installed on the executors."""
    sc = spark.sparkContext
    if sc in _contexts_with_package:
        return
    package_dir = Path(__file__).resolve().parents[1]
    # If the package is not a folder, it was imported from an archive that Spark already distributes.
    if package_dir.is_dir():
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for source in package_dir.rglob("*.py"):
                archive.writestr(
                    source.relative_to(package_dir.parent).as_posix(),
                    source.read_bytes(),
                )
        path = scratch_path(spark, package_dir.name) + ".zip"
        files.create_file(spark, path, buffer.getvalue())
        sc.addPyFile(path)
    _contexts_with_package.add(sc)
