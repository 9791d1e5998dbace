"""WARC record conversion, content-addressed archiving and file I/O.

A records DataFrame has two binary columns: `head` (the raw WARC and HTTP headers, including their terminating
blank lines) and `payload`. Concatenating them and appending two CRLFs gives the serialized record.
"""

from tuneloom.llm.warc.archive import restore_records, store_records
from tuneloom.llm.warc.files import read_warc, write_warc
from tuneloom.llm.warc.records import describe_records, page_records, record_pages

__all__ = [
    "describe_records",
    "page_records",
    "read_warc",
    "record_pages",
    "restore_records",
    "store_records",
    "write_warc",
]
