import base64
import gzip
import hashlib
import random
import re
import zlib
from unittest.mock import ANY

import pytest
from pyspark.sql.functions import lit

from tests.helpers import (
    fail_first_attempt,
    frame,
    settings,
    to_sorted_tuples,
    write_file,
)
from tests.llm.corpora import PAGES_SCHEMA, documents, sort_rows
from tuneloom.llm import queries, warc
from tuneloom.llm.warc.parsing import parse_file

RECORDS_SCHEMA = "head binary, payload binary"


def resource(payload: bytes) -> tuple[bytes, bytes]:
    return (
        b"WARC/1.1\r\nWARC-Type: resource\r\nContent-Length: %d\r\n\r\n" % len(payload),
        payload,
    )


def brute_force_records(pages: list[tuple]) -> list[tuple]:
    first_id_by_payload, results = {}, []
    for page_id, _, html in sorted(pages, key=lambda page: (page[0] is None, page[0])):
        payload = (html or "").encode()
        type_and_ref = (
            ("revisit", first_id_by_payload[payload])
            if payload in first_id_by_payload
            else ("response", None)
        )
        first_id_by_payload.setdefault(payload, page_id)
        results.append(
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *type_and_ref,
            )
        )
    return sort_rows(results)


def test_edge_case_pages_round_trip_exactly_through_archive_and_warc_files(
    spark, as_if_huge, tmp_path
):
    nested_record = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    pages = [
        (5, None, None),
        (3, "u\r\nWARC-Type: x", ""),
        (4, "é", nested_record),
        (6, "u", "😀" * 500_000),
    ]
    pages += [
        (7, "u", "twice"),
        (7, "u", "twice"),
        (None, "u", "nameless"),
        (None, "u", ""),
    ]
    pages += [(100 - i, f"u{i}", "<p>hot") for i in range(40)]
    records_df = warc.page_records(documents(spark, pages, PAGES_SCHEMA))
    warc.store_records(records_df, f"{tmp_path}/archive")
    assert spark.read.parquet(f"{tmp_path}/archive/payloads").count() == 6
    warc.write_warc(
        warc.restore_records(spark, f"{tmp_path}/archive"), f"{tmp_path}/files"
    )
    result_df = warc.read_warc(spark, f"{tmp_path}/files")
    assert to_sorted_tuples(result_df) == to_sorted_tuples(records_df)
    assert to_sorted_tuples(
        warc.describe_records(result_df).drop("url")
    ) == brute_force_records(pages)

    headers = b"".join(header for header, _ in to_sorted_tuples(result_df))
    record_ids = set(
        re.findall(rb"WARC-Record-ID: (<urn:uuid:[0-9a-f-]{36}>)", headers)
    )
    assert (
        len(record_ids) == len(pages)
        and len(record_ids & set(re.findall(rb"WARC-Refers-To: (\S+)", headers))) == 3
    )


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark):
    pages_df = frame(
        spark,
        [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")],
        PAGES_SCHEMA,
    )
    metadata_df = warc.describe_records(
        warc.page_records(pages_df, min_revisit_bytes=3)
    )
    assert to_sorted_tuples(metadata_df, "page_id", "refers_to") == [
        (1, None),
        (2, None),
        (3, None),
        (4, 3),
    ]


def test_round_trip_preserves_headers_and_binary_payloads_of_external_files(
    spark, tmp_path
):
    header = (
        b"WARC/1.0\r\nwarc-type:  resource\r\nX: \xff\r\ncontent-length:256\r\n\r\n"
    )
    payload = bytes(range(256))
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.warc").write_bytes(header + payload + b"\r\n\r\n")
    (tmp_path / "in/b.warc.gz").write_bytes(
        gzip.compress(header + payload + b"\r\n\r\n") * 2
    )
    warc.store_records(warc.read_warc(spark, f"{tmp_path}/in"), f"{tmp_path}/archive")
    warc.write_warc(
        warc.restore_records(spark, f"{tmp_path}/archive"), f"{tmp_path}/out"
    )
    written = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("out/*.warc.gz")
    )
    assert written == (header + payload + b"\r\n\r\n") * 3

    # This file is intentionally truncated.
    (tmp_path / "in/c.warc").write_bytes(header + payload[:100])
    with pytest.raises(Exception, match="cut-off WARC record"):
        warc.read_warc(spark, f"{tmp_path}/in").collect()


def test_each_record_is_a_separate_gzip_member(spark, tmp_path):
    records = [
        resource(payload)
        for payload in (b"", b"\0", bytes(range(256)), bytes(1 << 24), b"last")
    ]
    warc.write_warc(
        frame(spark, records, RECORDS_SCHEMA).repartition(1),
        f"{tmp_path}/out",
        max_file_bytes=200,
    )
    filenames = [file.name for file in tmp_path.glob("out/part-*")]
    members = []
    assert len(filenames) == 4 and all(name.endswith(".warc.gz") for name in filenames)
    for remaining in ((tmp_path / "out" / name).read_bytes() for name in filenames):
        while remaining:
            decompressor = zlib.decompressobj(wbits=31)
            members.append(decompressor.decompress(remaining))
            assert decompressor.eof
            remaining = decompressor.unused_data
    assert sorted(filter(None, members)) == sorted(
        header + payload + b"\r\n\r\n" for header, payload in records
    )


def test_streams_compressed_files_with_mixed_line_endings_in_payloads(spark, tmp_path):
    rng = random.Random(1)
    records = [
        resource(bytes(rng.choices(b"\r\n\r\n\xff", k=50 * i)) + b"\r\n" * (i % 3))
        for i in range(90)
    ]
    for i in range(3):
        members = [
            gzip.compress(header + payload + b"\r\n\r\n")
            for header, payload in records[i::3]
        ]
        (tmp_path / f"{i}.warc.gz").write_bytes(b"".join(members))
    chunked_read_conf = {
        "spark.sql.sources.binaryFile.maxLength": 1,
        "spark.sql.execution.arrow.maxBytesPerBatch": 2000,
    }
    with settings(spark, chunked_read_conf):
        assert to_sorted_tuples(warc.read_warc(spark, str(tmp_path))) == sorted(records)


def test_remote_write_fills_files_to_size_limit_with_task_retries(
    spark, tmp_path, remote_folder
):
    rng = random.Random(2)
    records = [resource(rng.randbytes(rng.randrange(800))) for _ in range(200)]
    warc.write_warc(
        fail_first_attempt(frame(spark, records, RECORDS_SCHEMA).repartition(2)),
        remote_folder,
        max_file_bytes=10_000,
    )
    file_sizes = sorted(file.stat().st_size for file in tmp_path.glob("[!.]*"))
    assert 9000 < file_sizes[2] and file_sizes[-1] <= 10_000
    assert to_sorted_tuples(warc.read_warc(spark, remote_folder)) == sorted(records)


@pytest.mark.parametrize(
    "http",
    [b"HTTP/1.0 200 OK\nA: b\n\n", b"HTTP/1.0 200 OK\r\nA: b\n\r\n", b"X\r\n\r\n"],
)
def test_http_headers_end_at_lf_or_crlf_blank_line(http):
    payload = b"one\r\n\r\ntwo\n\n"
    header = (
        b"WARC/1.1\r\nContent-Type: application/http\r\nContent-Length: %d\r\n\r\n"
        % len(http + payload)
    )
    assert list(parse_file(iter([header + http + payload + b"\r\n\r\n"]))) == [
        (header + http, payload)
    ]


@pytest.mark.parametrize("piece_bytes", [1, 50, 1 << 20])
def test_recovers_adjacent_records_after_truncation_at_any_offset(piece_bytes):
    before, middle, after = (
        b"".join(resource(payload)) + b"\r\n\r\n"
        for payload in (b"a", b"b" * 9, b"c" * 99)
    )
    for corrupt_data in [middle[:n_bytes] for n_bytes in range(1, len(middle))] + [
        b"junk" * 40_000
    ]:
        content = before + corrupt_data + after
        actual = list(
            parse_file(
                content[start : start + piece_bytes]
                for start in range(0, len(content), piece_bytes)
            )
        )
        assert actual == [
            resource(b"a"),
            (len(before), ANY, corrupt_data[:4096]),
            resource(b"c" * 99),
        ]


def test_quarantines_corrupt_records_and_keeps_valid_records(spark, tmp_path):
    records = [resource(b"%d" % i * 300) for i in range(100)]
    serialized = [header + payload + b"\r\n\r\n" for header, payload in records]
    # Two records are intentionally truncated.
    chunks = [
        *serialized[:40],
        serialized[40][:100],
        *serialized[41:99],
        serialized[99][:70],
    ]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(map(gzip.compress, chunks)))
    valid_df = warc.read_warc(
        spark, f"{tmp_path}/a.warc.gz", quarantine=f"{tmp_path}/damaged"
    )
    assert to_sorted_tuples(valid_df) == sorted(records[:40] + records[41:99])
    assert to_sorted_tuples(spark.read.parquet(f"{tmp_path}/damaged").drop("file")) == [
        (len(b"".join(chunks[:i])), "cut-off WARC record", chunk)
        for i, chunk in [(40, chunks[40]), (99, ANY)]
    ]


def test_decodes_successful_html_responses_from_external_crawl(spark):
    gzipped = gzip.compress("<p>é".encode())
    chunked = b"2\r\n%s\r\n%x\r\n%s\r\n0\r\n\r\n" % (
        gzipped[:2],
        len(gzipped) - 2,
        gzipped[2:],
    )
    responses = [
        (b"200 OK\r\nContent-Type: text/html; charset=ISO-8859-1", b"<p>\xe9"),
        (b"200 OK\r\nContent-Encoding: gzip\r\nTransfer-Encoding: chunked", chunked),
        (b"200 OK\nTransfer-Encoding: chunked", b"<meta charset='cp1251'>\xe9"),
        (b"200 OK\r\nContent-Type: text/html; charset=unheard-of", b"\xff"),
        (b"200 OK\r\nContent-Encoding: gzip", gzipped[:-9]),
        (b"200 OK\r\nContent-Type: image/png", b"picture"),
        (b"404 Not Found", b"<p>gone"),
    ]
    header_template = b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Target-URI: <u%d>\r\n\r\nHTTP/1.1 %s\r\n\r\n"
    records = [
        (header_template % (i, http), body) for i, (http, body) in enumerate(responses)
    ] + [resource(b"x"), (None, None)]
    pages = to_sorted_tuples(
        warc.record_pages(frame(spark, records, RECORDS_SCHEMA)),
        "url",
        "html",
        "page_id",
    )
    assert [html for _, html, _ in pages] == [
        "<p>é",
        "<p>é",
        "<meta charset='cp1251'>й",
        "�",
        None,
    ]
    assert [url for url, *_ in pages] == [f"u{i}" for i in range(5)] and len(
        {page[2] for page in pages}
    ) == 5


@pytest.mark.parametrize(
    "damage", [lambda df: df.withColumn("payload", lit(b"x")), lambda df: df.limit(0)]
)
def test_restore_raises_on_corrupt_or_missing_payload(spark, tmp_path, damage):
    warc.store_records(
        frame(spark, [(b"head", b"payload")], "head binary, payload binary"),
        f"{tmp_path}/good",
    )
    spark.read.parquet(f"{tmp_path}/good/heads").write.parquet(f"{tmp_path}/bad/heads")
    damage(spark.read.parquet(f"{tmp_path}/good/payloads")).write.parquet(
        f"{tmp_path}/bad/payloads"
    )
    with pytest.raises(Exception, match="missing or damaged payload"):
        warc.restore_records(spark, f"{tmp_path}/bad").collect()


def test_empty_input_returns_no_records(spark, tmp_path):
    write_file(tmp_path / "pages.parquet", [], PAGES_SCHEMA)
    assert queries.archived_pages(spark, str(tmp_path)).count() == 0


def test_archived_pages_query_matches_brute_force(spark, sample_dir):
    pages = to_sorted_tuples(queries.read_corpus_table(spark, sample_dir, "pages"))
    assert to_sorted_tuples(
        queries.archived_pages(spark, sample_dir).drop("url")
    ) == brute_force_records(pages)
