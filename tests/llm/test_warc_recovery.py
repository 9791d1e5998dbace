"""Reading on after broken gzip members. All records, and the damage done to them, are made up for the test."""

import gzip
import random

import pytest

from tests.helpers import to_sorted_tuples
from tuneloom.llm.warc import parsing, read_warc
from tuneloom.llm.warc.parsing import CorruptRecord, Record, parse_file

PAYLOADS = [f"payload {i} ".encode() * 20 for i in range(3)]


def record(payload: bytes) -> bytes:
    return (
        b"WARC/1.1\r\nWARC-Type: resource\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n"
        % (len(payload), payload)
    )


def member(*payloads: bytes) -> bytes:
    return gzip.compress(b"".join(map(record, payloads)), mtime=0)


def corrupt_byte(data: bytes, offset: int) -> bytes:
    return data[:offset] + bytes([data[offset] ^ 0x21]) + data[offset + 1 :]


def parse_warc(data: bytes, chunk_size: int) -> tuple[list[bytes], list[int]]:
    """Return the parsed payloads and the offsets of corrupt gzip members."""
    parsed = list(
        parse_file(
            (
                data[start : start + chunk_size]
                for start in range(0, len(data), chunk_size)
            ),
            True,
        )
    )
    corrupt_offsets = [
        item.offset
        for item in parsed
        if isinstance(item, CorruptRecord) and item.reason == "broken gzip member"
    ]
    return [
        item.payload for item in parsed if isinstance(item, Record)
    ], corrupt_offsets


@pytest.mark.parametrize("piece_bytes", [1, 7, 10_000])
def test_recovers_adjacent_members_after_truncation_or_corruption_at_any_offset(
    piece_bytes,
):
    before, middle, after = map(member, PAYLOADS)
    truncated = [middle[:length] for length in range(1, len(middle))]
    # Skip gzip header bytes 4 to 9 (MTIME, XFL and OS), which are not covered by a checksum.
    corrupted = [
        corrupt_byte(middle, offset)
        for offset in range(len(middle))
        if not 4 <= offset < 10
    ]
    for invalid_member in truncated + corrupted:
        assert parse_warc(before + invalid_member + after, piece_bytes) == (
            PAYLOADS[::2],
            [len(before)],
        )


def test_single_member_file_is_streamed_and_read_up_to_truncation(monkeypatch):
    monkeypatch.setattr(parsing, "_MAX_UNCHECKED_BYTES", 5000)
    payloads = [random.Random(seed).randbytes(1000) for seed in range(100)]
    compressed = member(*payloads)
    assert parse_warc(compressed, 999) == (payloads, [])
    recovered, corrupt_offsets = parse_warc(compressed[: len(compressed) // 2], 999)
    assert (
        recovered == payloads[: len(recovered)]
        and len(recovered) >= 48
        and corrupt_offsets == [0]
    )


def test_corrupt_members_are_quarantined_or_raise_without_quarantine_path(
    spark, tmp_path, remote_folder
):
    payloads = [random.Random(seed).randbytes(50_000) for seed in range(30)]
    members = list(map(member, payloads))
    members[0], members[10], members[29] = (
        corrupt_byte(members[0], 0),
        corrupt_byte(members[10], 25_000),
        members[29][:9],
    )
    (tmp_path / "crawl").mkdir()
    (tmp_path / "crawl" / "damaged.warc.gz").write_bytes(b"".join(members))
    (tmp_path / "crawl" / "sound.warc.gz").write_bytes(member(*PAYLOADS))

    valid_df = read_warc(
        spark, f"{remote_folder}/crawl", quarantine=str(tmp_path / "quarantine")
    )
    assert sorted(row.payload for row in valid_df.collect()) == sorted(
        payloads[1:10] + payloads[11:29] + PAYLOADS
    )
    quarantined = to_sorted_tuples(
        spark.read.parquet(str(tmp_path / "quarantine")), "offset", "reason"
    )
    assert quarantined == [
        (sum(map(len, members[:index])), "broken gzip member") for index in (0, 10, 29)
    ]
    with pytest.raises(Exception, match="damaged.warc.gz"):
        read_warc(spark, str(tmp_path / "crawl")).count()
