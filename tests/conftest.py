import os
import uuid
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import HealthCheck
from hypothesis import settings as hypothesis_settings
from pyspark.sql import DataFrameWriter, SparkSession

from tests.helpers import arrow_table, get_physical_plan, settings
from tests.odd_rows import EDGE_CASE_ROWS
from tuneloom.runtime.session import BROADCAST_ROWS, SLICE_ROWS, build_session
from tuneloom.sources.tables import SCHEMAS, table_path

hypothesis_settings.register_profile(
    "repeatable",
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
hypothesis_settings.load_profile("repeatable")


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session(
        # Allow each task to fail once so that tests can exercise retries.
        "local[*, 2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.default.parallelism": "2",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.maxMetadataStringLength": "1000",
            # Use a large UTC offset to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Asia/Ho_Chi_Minh",
            # The tests run many short jobs, which the JVM's optimizing compiler would only slow down.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:+UseSerialGC -XX:ReservedCodeCacheSize=400m",
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("FATAL")
    yield session
    session.stop()


@pytest.fixture
def as_if_huge(spark: SparkSession) -> Iterator[None]:
    """Lower the size thresholds so that small tables exercise the large-table code paths."""
    with settings(
        spark,
        {SLICE_ROWS: 7, BROADCAST_ROWS: 1, "spark.sql.autoBroadcastJoinThreshold": -1},
    ):
        yield


@pytest.fixture
def remote_folder(spark: SparkSession, tmp_path: Path) -> str:
    """Simulate cluster storage by mounting `tmp_path` at a ViewFS URI that only Hadoop file systems can open."""
    mount_id = uuid.uuid4().hex
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.s{mount_id}.link./data", tmp_path.as_uri()
    )
    return f"viewfs://s{mount_id}/data"


@pytest.fixture
def stored_plans(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> list[str]:
    """Capture the physical plan of every DataFrame written or checkpointed during the test."""
    plans = []

    def capture_plans(cls: type, method_name: str) -> None:
        original = getattr(cls, method_name)

        def wrapper(self, *args, **kwargs):
            plans.append(
                get_physical_plan(self._df if cls is DataFrameWriter else self)
            )
            return original(self, *args, **kwargs)

        monkeypatch.setattr(cls, method_name, wrapper)

    for file_format in ("parquet", "json", "csv"):
        capture_plans(DataFrameWriter, file_format)
    capture_plans(type(spark.range(0)), "checkpoint")
    return plans


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.001",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def data_dir(
    spark: SparkSession, sample_dir: str, tmp_path_factory: pytest.TempPathFactory
) -> str:
    """Return a directory of the sample tables with edge-case rows added, written in reverse row order."""
    output_dir = str(tmp_path_factory.mktemp("tables"))
    for name, schema in SCHEMAS.items():
        edge_cases = arrow_table(EDGE_CASE_ROWS[name], schema)
        sample = pq.read_table(
            table_path(sample_dir, name), columns=edge_cases.column_names
        ).cast(edge_cases.schema)
        pq.write_table(
            pa.concat_tables([sample, edge_cases])[::-1], table_path(output_dir, name)
        )
    return output_dir


@pytest.fixture(scope="session")
def empty_dir(sample_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory in which all tables are empty except the token vocabulary and model weights."""
    output_dir = str(tmp_path_factory.mktemp("empty"))
    for name in SCHEMAS:
        table = pq.read_table(table_path(sample_dir, name))
        pq.write_table(
            table if name in ("token_vocab", "model_weights") else table[:0],
            table_path(output_dir, name),
        )
    return output_dir
