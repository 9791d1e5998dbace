"""Strict parsing and per-record validation of untrusted CSV.

Spark's CSV reader is lenient: it accepts stray quotes and records truncated inside a quoted field.
To keep such records out of training data, files are first split into raw records and each record is
then validated independently. A malformed record is reported with its raw text and never affects
other records, because lines are merged only when they form a well-formed record.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    get,
    left,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    raise_error,
    regexp_extract_all,
    replace,
    shiftleft,
    sort_array,
    struct,
    substring,
    substring_index,
    translate,
    when,
    zeroifnull,
)

from tuneloom.functions.paths import percent_decode
from tuneloom.operators.joins import broadcast_if_small
from tuneloom.operators.ordering import (
    Ordering,
    max_before,
    min_after,
    rows_before,
    sum_before,
    with_position,
)
from tuneloom.runtime import files
from tuneloom.runtime.scratch import checkpoint, add_pushdown_barrier, stage
from tuneloom.sources.csv import BYTE_ORDER_MARK
from tuneloom.sources.parquet import repartition_if_needed, write_parquet
from tuneloom.sources.versions import publish
from tuneloom.validation import require_columns, require_paths

PAIR_COLUMNS = ("question", "answer")

_CSV_GLOB = "*.{csv,CSV,csv.gz,csv.bz2,csv.zst}"
# These patterns avoid backtracking, so fields of any length match in linear time and without recursion.
_OPEN_QUOTE = r'"(?>[^"]+|"")*+'
_FIELD = rf'(?>{_OPEN_QUOTE}"|[^,"\r\n]*)'
_STRICT_FIELD = rf"\G({_FIELD}),"
_ENDS_IN_QUOTES = rf"\A(?:{_FIELD},)*+{_OPEN_QUOTE}\z"
_ENDS_RECORD = rf"\A(?:{_FIELD},)*+{_FIELD}\r?\z"
# A record ID packs the file number into the high bits and the starting line number into this many low bits.
_RECORD_BITS = 40
_LINE_BYTES = 1024


def parse_records(
    records: DataFrame, columns: Sequence[str] = PAIR_COLUMNS
) -> DataFrame:
    """Add `status`, `question` and `answer` to raw records, dropping empty records and headers.

    `status` is "ok" if `raw_text` has exactly the declared `columns`, each either unquoted or fully
    quoted, and "bad" otherwise. Empty fields, and both fields of a bad record, are null.
    """
    raw_text = col("raw_text")
    header = ",".join(columns)
    fields = [get("_fields", index) for index in range(len(columns))]
    # Matching stops at the first malformed field, so a record is valid if its fields and commas span its full length.
    is_valid = sum(map(octet_length, fields), lit(len(columns) - 1)) == octet_length(
        raw_text
    )
    pair_exprs = {
        name: when(is_valid, _unquote(fields[columns.index(name)]))
        for name in PAIR_COLUMNS
    }
    return add_pushdown_barrier(
        records.filter(~raw_text.isin("", header, BYTE_ORDER_MARK + header))
        .withColumn(
            "_fields",
            regexp_extract_all(concat(raw_text, lit(",")), lit(_STRICT_FIELD)),
        )
        .withColumns({"status": when(is_valid, "ok").otherwise("bad"), **pair_exprs})
        .drop("_fields")
    )


def complete_pairs(parsed_df: DataFrame) -> DataFrame:
    """Return the parsed records that have both a question and an answer."""
    return parsed_df.filter(_is_complete()).select("record_id", *PAIR_COLUMNS)


def rejected_records(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected records with their source, raw text and `reason`: "bad" or "incomplete"."""
    reason = when(col("status") == "bad", "bad").otherwise("incomplete")
    return (
        parsed_df.filter(~_is_complete())
        .withColumn("reason", reason)
        .drop("status", *PAIR_COLUMNS)
    )


def read_parsed_records(spark: SparkSession, path: str) -> DataFrame:
    """Parse and stage the CSV file or folder at `path`, or the raw records of a ``.parquet`` table.

    Columns are taken from the CSV header, which must include `question` and `answer`. A file with a
    mismatched header fails the job, since all its records would be parsed incorrectly. The raw text is kept
    only for rejected records.
    """
    if path.rstrip("/").endswith(".parquet"):
        records = require_columns(
            spark.read.parquet(path), "record_id", "file_name", "raw_text"
        )
        parsed_df = parse_records(repartition_if_needed(records))
    else:
        csv_df = spark.read.options(**_get_csv_glob_options(spark, path)).csv(
            path, header=True, escape='"'
        )
        columns = require_columns(csv_df, *PAIR_COLUMNS).columns
        parsed_df = parse_records(
            _drop_headers(read_raw_records(spark, path), columns), columns
        )
    return stage(
        parsed_df.withColumn("raw_text", when(~_is_complete(), col("raw_text")))
    )


def read_raw_records(spark: SparkSession, path: str) -> DataFrame:
    """Split a file, or the CSV files of a folder, into rows of `record_id, file_name, line_no, raw_text`.

    A record is a sequence of valid fields terminated by a line ending; any other line becomes its own record.
    IDs are ordered by file name and position in the file. The result is independent of input partitioning.
    """
    file_path = col("_metadata.file_path").alias("file")
    lines = spark.read.options(**_get_csv_glob_options(spark, path)).text(
        path, lineSep="\n"
    )
    records = _merge_multiline_records(
        lines.select(
            file_path, col("_metadata.file_block_start").alias("block"), "value"
        )
    )
    files_df = (
        spark.read.options(**_get_csv_glob_options(spark, path))
        .format("binaryFile")
        .load(path)
    )
    files_df = checkpoint(
        files_df.select(file_path).withColumn("name", percent_decode("file"))
    )
    file_numbers_df = broadcast_if_small(
        with_position(files_df, [], ["name"], "file_no"), at_most=files_df
    )
    text = col("text")
    return records.join(file_numbers_df, "file").select(
        (shiftleft("file_no", _RECORD_BITS) + col("line_no")).alias("record_id"),
        substring_index("name", "/", -1).alias("file_name"),
        "line_no",
        when(text.endswith("\r"), left(text, length(text) - 1))
        .otherwise(text)
        .alias("raw_text"),
    )


def check_csv_files(spark: SparkSession, path: str, quarantine_path: str) -> DataFrame:
    """Return all parsed records of question/answer files, with or without headers, and quarantine malformed ones."""
    require_paths(path=path, quarantine_path=quarantine_path)
    is_malformed = col("status") == "bad"
    parsed_df = parse_records(read_raw_records(spark, path))
    parsed_df = stage(
        parsed_df.withColumn("raw_text", when(is_malformed, col("raw_text")))
    )
    publish(
        rejected_records(parsed_df.filter(is_malformed)), quarantine_path, write_parquet
    )
    return parsed_df.drop("raw_text")


def _get_csv_glob_options(spark: SparkSession, path: str) -> dict[str, str]:
    return {} if files.is_file(spark, path) else {"pathGlobFilter": _CSV_GLOB}


def _drop_headers(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    is_header = translate("raw_text", BYTE_ORDER_MARK + '"', "").isin(
        "", ",".join(columns)
    )
    header_error = raise_error(
        concat(lit(f"expected the header {','.join(columns)} in "), "file_name")
    )
    return records.filter(
        when(col("line_no") > 1, True).when(is_header, False).otherwise(header_error)
    )


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge lines into records without scanning any file sequentially.

    Each line is parsed speculatively from both quote states. Starting outside quotes, it opens a multiline
    record if it ends inside quotes and the next line that leaves them ends the record validly. Starting inside,
    it either stays in quotes or leaves them. If both parses end in the same state, the line resets the state
    regardless of earlier lines; otherwise it preserves or toggles it. A line's actual starting state is
    therefore given by the last reset and the parity of the toggles since then.
    """
    continuation = concat(lit('"'), "value")
    line_exprs = {
        "line": monotonically_increasing_id(),
        "ends_in_quotes": col("value").rlike(_ENDS_IN_QUOTES),
        "stays": continuation.rlike(_ENDS_IN_QUOTES),
        "closes": continuation.rlike(_ENDS_RECORD),
    }
    lines = stage(lines.withColumns(line_exprs))
    opens_multiline = col("ends_in_quotes") & col("next_end.closes").eqNullSafe(True)
    stays_in_quotes = col("stays")
    state_reset = when(
        opens_multiline == stays_in_quotes,
        struct("earlier", (opens_multiline.cast("int") + col("flips")).alias("parity")),
    )
    starts_in_quotes = (zeroifnull("settled.parity") + col("flips")) % 2 == 1

    ordering = Ordering.of(lines, ["file"], ["block", "line"], _LINE_BYTES)
    candidate_end = when(~stays_in_quotes, struct("block", "line", "closes"))
    lines = ordering.measure(
        lines, next_end=min_after(candidate_end), earlier=rows_before()
    )
    lines = ordering.measure(
        lines, flips=sum_before((opens_multiline & ~stays_in_quotes).cast("int"))
    )
    lines = ordering.measure(lines, settled=max_before(state_reset))
    record_continues = when(starts_in_quotes, stays_in_quotes).otherwise(
        opens_multiline
    )
    last_line = when(record_continues, col("next_end.line")).otherwise(col("line"))
    text = array_join(
        sort_array(collect_list(struct("earlier", "value")))["value"], "\n"
    )
    return lines.groupBy("file", last_line).agg(
        (F.min("earlier") + 1).alias("line_no"), text.alias("text")
    )


def _unquote(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def _is_complete() -> Column:
    return col("question").isNotNull() & col("answer").isNotNull()
