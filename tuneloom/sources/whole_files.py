"""Write files with custom names or raw binary content, which Spark's writers do not support directly.

Tasks still write through those writers, so every filesystem that Spark supports works, and output from failed or
retried tasks is never visible.
"""

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, length, lit, raise_error, substring, when

from tuneloom.functions.columns import column
from tuneloom.runtime import files
from tuneloom.runtime.session import shuffle_partitions


def write_line_files(
    df: DataFrame, folder: str, name_col: str, order_col: str, text_col: str
) -> None:
    """Write a new UTF-8 file per `name_col` value, with `text_col` as LF-terminated lines sorted by `order_col`.

    To handle skew toward one file, lines are range-partitioned, sorted and written, and only the finished part files
    are concatenated. Null text becomes an empty line. A name that is null or allows path traversal fails the job.
    """
    spark = df.sparkSession
    is_valid_name = column(name_col).rlike(r"\A(?!\.{1,2}\z)[^/\\]+\z")
    validated_name = when(is_valid_name, column(name_col)).otherwise(
        raise_error(concat_ws("", lit("bad file name "), name_col))
    )
    lines_df = df.select(
        validated_name.alias("name"),
        column(order_col).alias("order"),
        column(text_col).alias("text"),
    )
    with files.temporary_folder(spark, folder) as temp_dir:
        range_partition_and_sort(lines_df, "name", "order").drop(
            "order"
        ).write.partitionBy("name").text(f"{temp_dir}/ranges", lineSep="\n")

        def concat_part_files(partition_dir: str) -> None:
            target = f"{folder}/{unquote(partition_dir.removeprefix('name='))}"
            files.join_files(
                spark,
                list_part_files(spark, f"{temp_dir}/ranges/{partition_dir}"),
                target,
            )

        files.map_concurrently(
            concat_part_files,
            [
                entry
                for entry in files.list_names(spark, f"{temp_dir}/ranges")
                if entry.startswith("name=")
            ],
        )


def write_binary_files(
    df: DataFrame, folder: str, extension: str, trailer: str
) -> None:
    """Write each value of a single binary column as a new file ``part-*.EXTENSION``.

    Spark's text writer passes bytes through unchanged but appends a line separator to each row. Every value must
    therefore end with the same ASCII `trailer`, which is stripped and then written back as the line separator.
    """
    spark = df.sparkSession
    content = column(*df.columns)
    body = substring(content, 1, length(content) - len(trailer)).cast("string")
    has_trailer = substring(content, -len(trailer), len(trailer)) == lit(
        trailer.encode()
    )
    bodies_df = df.select(
        when(has_trailer, body).otherwise(
            raise_error(f"a file does not end in {trailer!r}")
        )
    )
    with files.temporary_folder(spark, folder) as temp_dir:
        bodies_df.write.options(
            maxRecordsPerFile=1, compression="none", lineSep=trailer
        ).text(f"{temp_dir}/files")
        parts = list_part_files(spark, f"{temp_dir}/files")
        files.move_all(
            spark,
            {
                part: f"{folder}/part-{index:07d}.{extension}"
                for index, part in enumerate(parts)
            },
        )


def range_partition_and_sort(df: DataFrame, *order_cols: str) -> DataFrame:
    """Range-partition and sort across all shuffle partitions, so the written part files are globally ordered."""
    sort_keys = list(map(column, order_cols))
    return df.repartitionByRange(
        shuffle_partitions(df.sparkSession), *sort_keys
    ).sortWithinPartitions(*sort_keys)


def list_part_files(spark: SparkSession, folder: str) -> list[str]:
    """List the non-empty Spark part files in a folder, in partition order."""
    names = [
        name
        for name, size in files.list_sizes(spark, folder).items()
        if name.startswith("part-") and size
    ]
    return [
        f"{folder}/{name}"
        for name in sorted(
            names, key=lambda name: (int(name.split("-")[1]), len(name), name)
        )
    ]
