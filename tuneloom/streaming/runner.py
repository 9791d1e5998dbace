"""The file source, sinks and folder layout shared by all streaming jobs."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tuneloom.runtime import files
from tuneloom.runtime.session import is_local, unless_set
from tuneloom.sources.keyed_table import KeyedTable
from tuneloom.validation import require_paths

# State is never evicted, so keep it in RocksDB rather than on the heap and checkpoint only each batch's changes.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_file_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read a Parquet folder or a single Parquet file as a stream with an explicit schema."""
    if files.is_file(spark, path):
        # The file source accepts only folders and globs, so convert the file name to a glob that matches it.
        folder, separator, name = path.rpartition("/")
        path = f"{folder}{separator}{{{name}}}"
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


@dataclass(frozen=True)
class RunningJob:
    """A job's started streaming queries and a function that reads its current output."""

    queries: list[StreamingQuery]
    read: Callable[[], DataFrame]

    def wait(self) -> DataFrame:
        """Block until all queries terminate and return the job's output. If one fails, the others are stopped."""
        active_queries = list(self.queries)
        try:
            while active_queries:
                active_queries = [
                    query for query in active_queries if not query.awaitTermination(1)
                ]
        finally:
            for query in active_queries:
                query.stop()
        return self.read()


@dataclass(frozen=True)
class JobFolder:
    """The root folder for a job's outputs and checkpoints. Restarting with the same folder resumes the job.

    Without a trigger `interval`, such as "1 minute", the job processes all available data and then stops.
    """

    path: str
    interval: str | None = None

    def __post_init__(self):
        require_paths(path=self.path)

    def table(
        self, spark: SparkSession, name: str, schema: str, keys: list[str]
    ) -> KeyedTable:
        return KeyedTable(spark, f"{self.path}/{name}", schema, keys)

    def append(
        self, df: DataFrame, name: str, file_format: str = "parquet"
    ) -> RunningJob:
        """Append to the subfolder `name` using Spark's file sink, whose metadata log ensures exactly-once output."""
        path = f"{self.path}/{name}"
        query = self._start(
            df.writeStream.format(file_format).option("path", path), name
        )
        return RunningJob(
            [query], lambda: df.sparkSession.read.load(path, file_format, df.schema)
        )

    def upsert(
        self, aggregated_df: DataFrame, name: str, keys: list[str]
    ) -> RunningJob:
        """Upsert a streaming aggregate into the table `name`. Each micro-batch writes only the updated keys."""
        spark = aggregated_df.sparkSession
        settings = dict(_STATE_SETTINGS)
        if is_local(spark):
            # Spark never coalesces state partitions, and the default of 200 would overload a single machine.
            settings["spark.sql.shuffle.partitions"] = str(
                spark.sparkContext.defaultParallelism
            )
        table = self.table(spark, name, aggregated_df.schema.toNullable().toDDL(), keys)
        with unless_set(spark, settings):
            return RunningJob(
                [self.for_each_batch(aggregated_df, name, table.upsert)], table.read
            )

    def for_each_batch(
        self, df: DataFrame, name: str, batch_fn: Callable[[DataFrame], None]
    ) -> StreamingQuery:
        """Call `batch_fn` on each micro-batch's new or updated rows. A batch may be replayed after a restart."""
        writer = df.writeStream.outputMode("update").foreachBatch(
            lambda batch_df, _: batch_fn(batch_df)
        )
        return self._start(writer, name)

    def _start(self, writer: DataStreamWriter, name: str) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            writer.trigger(**trigger)
            .option("checkpointLocation", f"{self.path}/_progress/{name}")
            .start()
        )
