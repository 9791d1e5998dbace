"""Convert between crawled pages and WARC 1.1 records, and extract header metadata."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    get,
    length,
    lit,
    lpad,
    make_valid_utf8,
    md5,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    sha1,
    sha2,
    split,
    struct,
    substring,
    substring_index,
    translate,
    unhex,
    when,
    xxhash64,
)

from tuneloom.llm.corpus import Corpus
from tuneloom.llm.expressions import let, null_to_empty
from tuneloom.llm.warc.bodies import decode_bodies
from tuneloom.llm.workspace import workspace
from tuneloom.operators.joins import broadcast_if_small, skew_aware_join
from tuneloom.runtime.scratch import ship_package, stage

# The standard profile URI for a revisit record with a duplicate payload.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
# The base32 alphabets used by `conv` and by RFC 4648, respectively.
_CONV_DIGITS = string.digits + string.ascii_uppercase[:22]
_BASE32_DIGITS = string.ascii_uppercase + "234567"


def page_records(
    pages: DataFrame,
    crawled_at: str = "1970-01-01T00:00:00Z",
    min_revisit_bytes: int = 0,
) -> DataFrame:
    """Build one record per (`page_id`, `url`, `html`) row, with the UTF-8 encoded HTML as its payload.

    Payloads of at least `min_revisit_bytes` are deduplicated: exactly one page with the smallest id (nulls last)
    becomes a response, and the rest become revisits with no payload. Null HTML is treated as empty, a null URL
    becomes "about:blank", line breaks in URLs are percent-encoded, and the id header is omitted for a null id.
    """
    rows = Corpus.of(pages, "page_id").select(
        page_id="page_id", url="url", payload="html"
    )
    rows = rows.withColumn("payload", null_to_empty("payload").cast("binary"))
    with workspace(pages.sparkSession) as store:
        candidates = rows.filter(length("payload") >= min_revisit_bytes)
        digests = store(
            candidates.select(
                "row", "page_id", unhex(sha2("payload", 256)).alias("sha256")
            )
        )
        canonical = F.min(
            struct(col("page_id").isNull().alias("unnamed"), "page_id", "row")
        ).alias("first")
        groups = store(
            digests.groupBy("sha256")
            .agg(canonical, count("*").alias("n"))
            .filter(col("n") > 1)
        )
        duplicates = skew_aware_join(digests, groups, "sha256", "n", "row").filter(
            col("row") != col("first.row")
        )
        rows = rows.join(
            broadcast_if_small(stage(duplicates.select("row", "first"))), "row", "left"
        )

    is_revisit = col("first").isNotNull()
    payload = when(is_revisit, lit(b"")).otherwise(col("payload"))
    http_headers = _build_header_block(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": lit("text/html; charset=utf-8"),
            "Content-Length": length("payload"),
        },
    )
    url = regexp_replace(
        regexp_replace(coalesce("url", lit("about:blank")), "\r", "%0D"), "\n", "%0A"
    )
    warc_headers = _build_header_block(
        "WARC/1.1",
        {
            "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
            "WARC-Record-ID": _record_id(col("row"), crawled_at),
            "WARC-Date": lit(crawled_at),
            "WARC-Target-URI": url,
            "WARC-Page-ID": col("page_id"),
            "WARC-Payload-Digest": concat(lit("sha1:"), "sha1"),
            "WARC-Profile": when(is_revisit, _IDENTICAL_PAYLOAD_PROFILE),
            "WARC-Refers-To": when(
                is_revisit, _record_id(col("first.row"), crawled_at)
            ),
            "WARC-Refers-To-Page-ID": col("first.page_id"),
            "Content-Type": lit("application/http;msgtype=response"),
            "Content-Length": octet_length(http_headers).cast("long") + length(payload),
        },
    )
    head = concat(warc_headers, http_headers).cast("binary")
    return rows.withColumn("sha1", _base32_sha1("payload")).select(
        head.alias("head"), payload.alias("payload")
    )


def record_pages(records: DataFrame) -> DataFrame:
    """Extract `page_id`, `url` and `html` from each successful HTML response, for use by downstream operators.

    Revisits are skipped as exact duplicates. Pages without a WARC-Page-ID get a hash of their headers as the id.
    The HTML is dechunked, decompressed and decoded with the charset declared in its headers or markup, defaulting
    to UTF-8. It is null if decompression fails.
    """
    ship_package(records.sparkSession)
    is_html = coalesce(_header("Content-Type", block=1).ilike("%html%"), lit(True))
    is_page = (
        (_header("WARC-Type") == "response")
        & get("blocks", 1).rlike(r"\AHTTP/\S+ +200\b")
        & is_html
    )
    pages = _with_header_blocks(records).filter(is_page)
    return pages.select(
        coalesce(_header("WARC-Page-ID").try_cast("long"), xxhash64("head")).alias(
            "page_id"
        ),
        btrim(_header("WARC-Target-URI"), lit("<>")).alias("url"),
        arrow_udf(decode_bodies, "string")(
            get("blocks", 1), coalesce("payload", lit(b""))
        ).alias("html"),
    )


def describe_records(records: DataFrame) -> DataFrame:
    """Return each record's `page_id`, `payload_bytes`, `payload_digest`, `record_type`, `refers_to` and `url`.

    Size and base32 SHA-1 are computed from the payload, or read from the headers for revisits, which have none.
    Missing headers yield null.
    """
    is_revisit = _header("WARC-Type") == "revisit"
    declared_digest = substring_index(_header("WARC-Payload-Digest"), ":", -1)
    declared_bytes = _header("Content-Length", block=1).try_cast("long")
    return _with_header_blocks(records).select(
        _header("WARC-Page-ID").try_cast("long").alias("page_id"),
        when(is_revisit, declared_bytes)
        .otherwise(length("payload"))
        .alias("payload_bytes"),
        when(is_revisit, declared_digest)
        .otherwise(_base32_sha1("payload"))
        .alias("payload_digest"),
        _header("WARC-Type").alias("record_type"),
        _header("WARC-Refers-To-Page-ID").try_cast("long").alias("refers_to"),
        _header("WARC-Target-URI").alias("url"),
    )


def _with_header_blocks(records: DataFrame) -> DataFrame:
    return records.withColumn(
        "blocks", split(make_valid_utf8(col("head").cast("string")), "\r\n\r\n")
    )


def _build_header_block(first_line: str, fields: dict[str, Column]) -> Column:
    """Build a CRLF-delimited header block, omitting null fields."""
    lines = [
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    ]
    return concat_ws("\r\n", lit(first_line), *lines, lit("\r\n"))


def _header(name: str, block: int = 0) -> Column:
    return get(
        regexp_extract_all(
            get("blocks", block), lit(f"\n(?i:{name}):[ \t]*([^\r\n]*)"), 1
        ),
        0,
    )


def _record_id(row: Column, crawled_at: str) -> Column:
    """Build a deterministic, name-based UUID so that ids are stable across task retries."""
    digest = md5(concat_ws(" ", lit(crawled_at), row, "sha1"))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _base32_sha1(column_name: str) -> Column:
    """Return the base32-encoded SHA-1, converting each group of 10 hex digits to 8 base32 digits."""

    def hex_to_base32(digest: Column) -> Column:
        return concat(
            *[
                lpad(conv(substring(digest, pos, 10), 16, 32), 8, "0")
                for pos in range(1, 40, 10)
            ]
        )

    return translate(
        let(sha1(column_name), hex_to_base32), _CONV_DIGITS, _BASE32_DIGITS
    )
