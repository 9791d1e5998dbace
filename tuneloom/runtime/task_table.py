"""Distribution and caching of data that every Python task needs in full, such as model parameters."""

import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import SparkFiles
from pyspark.sql import DataFrame

from tuneloom.runtime.scratch import stage
from tuneloom.runtime.session import (
    MAX_MODEL_BYTES,
    broadcast_rows,
    require_within_limit,
)

_NUMBER_BYTES = 8

# Caches this Python worker's last loaded value. Workers are reused across tasks, and large models load slowly.
_worker_cache: dict[uuid.UUID, object] = {}


@dataclass(frozen=True)
class WorkerCachedValue[Value]:
    """A value that is lazily loaded by `load` in each Python worker and cached across tasks."""

    load: Callable[[], Value]
    _key: uuid.UUID = field(default_factory=uuid.uuid4, init=False, repr=False)

    def get(self) -> Value:
        if self._key not in _worker_cache:
            _worker_cache.clear()
            _worker_cache[self._key] = self.load()
        return _worker_cache[self._key]


@dataclass(frozen=True)
class TaskTable:
    """A table that is serialized with the tasks if small, or else staged and distributed through SparkFiles."""

    source: pa.Table | list[str]

    @classmethod
    def of(cls, df: DataFrame) -> "TaskTable":
        """Make a narrow numeric DataFrame available to tasks, subject to the per-worker size limit."""
        spark = df.sparkSession
        max_rows = broadcast_rows(df.sparkSession)
        head = df.limit(max_rows + 1).toArrow()
        if len(head) <= max_rows:
            return cls(head)
        staged_df = stage(df)
        require_within_limit(
            spark,
            MAX_MODEL_BYTES,
            staged_df.count() * len(df.columns) * _NUMBER_BYTES,
            "the model",
        )
        paths = staged_df.inputFiles()
        for path in paths:
            spark.sparkContext.addFile(path)
        return cls([path.rpartition("/")[2] for path in paths])

    def read(self) -> pa.Table:
        if isinstance(self.source, pa.Table):
            return self.source
        return pa.concat_tables(
            pq.read_table(SparkFiles.get(name)) for name in self.source
        )
