"""Test period formatting against pandas, period metadata in Parquet files, and CSV export."""

import csv
import json
import random
from datetime import UTC, date, datetime

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, nullif, transform

from tests.helpers import (
    fail_first_attempt,
    frame,
    settings,
    to_sorted_tuples,
    write_file,
)
from tuneloom.cli import main
from tuneloom.functions.periods import frequency_code, format_period
from tuneloom.plans.export import export_as_csv
from tuneloom.runtime import files
from tuneloom.sources.period_marks import (
    read_period_metadata_by_file,
    resolve_period_columns,
    read_with_periods,
    write_with_periods,
)

pytestmark = pytest.mark.filterwarnings("ignore:Period with BDay freq is deprecated")

FREQUENCY_CODES = "Y Y-JUN Q Q-JAN Q-MAR Q-NOV M 2M W W-MON W-WED W-SAT B D h min 15min s ms us ns".split()


def format_with_pandas(ordinal: int, freq: str) -> str:
    """Format a period ordinal with pandas, zero-padding years to four digits."""
    parts = str(pd.Period(ordinal=ordinal, freq=freq)).split("/")
    return "/".join(
        "0" * (4 - len(part.replace("Q", "-").partition("-")[0])) + part
        for part in parts
    )


def format_with_spark(
    spark, ordinals: dict[str, list[int | None]]
) -> dict[str, list[str | None]]:
    df = frame(
        spark,
        [list(ordinals.values())],
        ", ".join(f"`{freq}` array<bigint>" for freq in ordinals),
    )
    formatted_cols = [
        transform(freq, lambda ordinal: format_period(ordinal, freq)).alias(freq)
        for freq in ordinals
    ]
    return df.repartition(1).select(*formatted_cols).first().asDict()


def test_all_frequencies_format_like_pandas_regardless_of_time_zone(spark):
    rng, ordinals = random.Random(1), {}
    for freq in FREQUENCY_CODES:
        date_bounds = (
            ["1678-01-01", "2262-01-01"]
            if freq == "ns"
            else [date(2, 1, 1), date(9998, 12, 31)]
        )
        low, high, dst_transition = (
            pd.Period(day, freq).ordinal for day in [*date_bounds, "2024-03-10 02:30"]
        )
        ordinals[freq] = [
            *range(-9, 9),
            dst_transition,
            *[rng.randint(low, high) for _ in range(100)],
        ]
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        actual = format_with_spark(spark, ordinals)
    assert actual == {
        freq: [format_with_pandas(ordinal, freq) for ordinal in ordinals[freq]]
        for freq in FREQUENCY_CODES
    }


def test_period_exceeding_supported_date_range_is_null(spark):
    expected_bounds = {
        "Y": ("0001", "9999"),
        "Y-JUN": ("0002", "9999"),
        "Q-MAR": ("0001Q4", "9999Q4"),
        "Q-NOV": ("0001Q2", "9999Q4"),
        "W": ("0001-01-01/0001-01-07", "9999-12-20/9999-12-26"),
        "W-WED": ("0001-01-04/0001-01-10", "9999-12-23/9999-12-29"),
        "B": ("0001-01-01", "9999-12-31"),
        "h": ("0001-01-01 00:00", "9999-12-31 23:00"),
        "us": ("0001-01-01 00:00:00.000000", "9999-12-31 23:59:59.999999"),
    }
    bounds = {
        freq: [pd.Period(limit, freq).ordinal for limit in (datetime.min, datetime.max)]
        for freq in expected_bounds
    }
    ordinals = {
        freq: [bound + offset for bound in bounds[freq] for offset in range(-4, 5)]
        for freq in expected_bounds
    }
    actual = {
        freq: list(filter(None, texts))
        for freq, texts in format_with_spark(spark, ordinals).items()
    }
    assert {
        freq: (texts[0], texts[-1]) for freq, texts in actual.items()
    } == expected_bounds

    extremes = format_with_spark(
        spark,
        {
            freq: [None, -(2**63), *[2**63 - 1] * (freq != "ns")]
            for freq in FREQUENCY_CODES
        },
    )
    assert not any(text for texts in extremes.values() for text in texts)


def test_frequency_code_normalizes_aliases_and_rejects_unknown_values():
    assert list(map(frequency_code, ["week", "A-JUN", "15T", "H", "Q"])) == [
        "W-SUN",
        "Y-JUN",
        "min",
        "h",
        "Q-DEC",
    ]
    for unknown_freq in ("fortnight", "M-JAN", "W-DEC", ""):
        with pytest.raises(ValueError, match="unknown period frequency"):
            frequency_code(unknown_freq)


def test_pandas_reads_periods_written_with_task_retries_to_non_arrow_filesystem(
    spark, tmp_path, remote_folder
):
    with pytest.raises((OSError, pa.ArrowException)):
        pq.read_table(remote_folder)
    df = spark.range(300, numPartitions=3).select(
        "id", nullif("id", lit(7)).cast("int").alias("a.week")
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 40}):
        write_with_periods(
            fail_first_attempt(df),
            f"{remote_folder}/weeks",
            {"a.week": "week"},
            file_bytes=1,
        )
    assert len(list((tmp_path / "weeks").glob("[!.]*"))) == 3 * 3 + 1

    expected = [(n, None if n == 7 else format_with_pandas(n, "W")) for n in range(300)]
    result_df, periods = read_with_periods(spark, f"{remote_folder}/weeks")
    assert (to_sorted_tuples(result_df), periods) == (expected, {"a.week": "W-SUN"})
    pandas_df = pd.read_parquet(tmp_path / "weeks")
    assert pandas_df["a.week"].dtype == "period[W-SUN]"
    assert pandas_df["a.week"].astype(str).tolist() == [
        text or "NaT" for _, text in expected
    ]


def test_reads_arrow_or_pandas_period_metadata_and_ignores_stale_entries(
    spark, tmp_path
):
    months = pd.PeriodIndex(["2024-01"], freq="M")
    table = pa.Table.from_pandas(
        pd.DataFrame(
            {"kept": months, "dropped": months, "retyped": months, "month": [648]}
        )
    )
    plain_table = pa.table({"kept": [648], "retyped": ["2024-01"], "month": [648]})
    pq.write_table(
        plain_table.replace_schema_metadata(table.schema.metadata),
        tmp_path / "stale.parquet",
    )
    pq.write_table(
        table.select(["kept", "month"]).replace_schema_metadata(),
        tmp_path / "arrow.parquet",
    )
    with pq.ParquetWriter(
        tmp_path / "pandas.parquet", plain_table.schema, store_schema=False
    ) as writer:
        writer.add_key_value_metadata(
            {
                "pandas": json.dumps(
                    {"columns": table.schema.pandas_metadata["columns"][:1]}
                )
            }
        )
    for file in tmp_path.iterdir():
        assert resolve_period_columns(spark, str(file)) == {"kept": "M"}


def test_conflicting_file_frequencies_are_rejected_unless_overridden(spark, tmp_path):
    for freq in "MD":
        pd.DataFrame({"asked": pd.PeriodIndex(["2024-01-01"], freq=freq)}).to_parquet(
            tmp_path / f"{freq}.parquet"
        )
    with pytest.raises(ValueError, match="has the periods"):
        resolve_period_columns(spark, str(tmp_path))
    assert resolve_period_columns(spark, str(tmp_path), {"asked": "day"}) == {
        "asked": "day"
    }


@pytest.mark.parametrize("arrow_can_open", [True, False])
def test_detects_single_conflicting_file_on_any_filesystem(
    spark, tmp_path, remote_folder, monkeypatch, arrow_can_open
):
    def write_period_file(name: str, freq: str) -> None:
        periods = {
            "asked": pd.PeriodIndex(["2024-01-01"], freq=freq),
            "due": pd.PeriodIndex(["2024"], freq="Q"),
        }
        pd.DataFrame(periods).to_parquet(tmp_path / name)

    source = str(tmp_path) if arrow_can_open else remote_folder
    if arrow_can_open:
        monkeypatch.delattr(files, "footer_notes")
    for i in range(40):
        write_period_file(f"{i:02d}.parquet", "M")
    (tmp_path / "empty.parquet").touch()
    assert resolve_period_columns(spark, source) == {"asked": "M", "due": "Q-DEC"}

    write_period_file("19 é+50%.parquet", "D")
    with pytest.raises(ValueError, match=r"19 é\+50%.parquet has"):
        resolve_period_columns(spark, source)
    assert resolve_period_columns(spark, source, {"asked": "day"}) == {
        "asked": "day",
        "due": "Q-DEC",
    }
    freq_by_file = {
        row.file.rpartition("/")[2]: row.periods["asked"]
        for row in read_period_metadata_by_file(spark, source).collect()
    }
    assert freq_by_file == {f"{i:02d}.parquet": "M" for i in range(40)} | {
        "19 é+50%.parquet": "D"
    }


def test_single_file_csv_export_matches_pandas(spark, tmp_path):
    periods = {
        freq: pd.period_range("1969-12-30", periods=200, freq=freq)
        for freq in ("Q", "W-WED", "h", "s")
    }
    pandas_df = pd.DataFrame(
        {"n": range(200, 0, -1), "text": ['é, "quoted"\nline'] * 200, **periods}
    )
    (tmp_path / "source").mkdir()
    for name, part_df in {"a": pandas_df[:150], "b": pandas_df[150:]}.items():
        part_df.to_parquet(tmp_path / "source" / f"{name}.parquet", index=False)
    for options in ([], ["--file-name=all.csv"]):
        main(
            [
                "export-csv",
                f"--input={tmp_path}/source",
                f"--output={tmp_path}/out",
                *options,
            ]
        )
    [file] = (tmp_path / "out").glob("[!._]*")
    assert file.read_bytes() == pandas_df.to_csv(index=False).encode("utf-8-sig")


def test_csv_export_serializes_unsupported_types_as_readable_strings(spark, tmp_path):
    schema = "n bigint, at timestamp, tags array<string>, raw binary, year bigint"
    source = write_file(
        tmp_path / "in.parquet",
        [(1, datetime(2025, 1, 31, tzinfo=UTC), ["a"], b"\xff", 54)],
        schema,
    )
    export = export_as_csv(spark, source, str(tmp_path / "out"), {"year": "year"})
    assert to_sorted_tuples(export.rows) == [
        (1, "2025-01-31 00:00:00+00:00", '["a"]', "FF", "2024")
    ]


@pytest.mark.parametrize("values", [[], [(None,), (3,)]])
@pytest.mark.parametrize("file_name", [None, "one.csv"])
def test_csv_export_writes_header_when_empty_and_preserves_null_rows(
    spark, tmp_path, values, file_name
):
    source = write_file(tmp_path / "in.parquet", values, "n bigint")
    assert (
        to_sorted_tuples(
            export_as_csv(
                spark, source, str(tmp_path / "out"), file_name=file_name
            ).rows
        )
        == values
    )
    [file] = (tmp_path / "out").glob("*.csv")
    assert next(csv.reader(file.read_text("utf-8").splitlines())) == ["\ufeffn"]
