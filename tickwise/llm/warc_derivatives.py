"""Derive metadata and plain-text conversion records from WARC response records.

Every response gives a ``metadata`` record with its HTTP status, headers and
digests, and every readable page also a ``conversion`` record with its text.
Both name the response in WARC-Refers-To, and their own ids follow from its id,
so a repeated run writes the same records.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import html
import re
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

READABLE = ("text/html", "application/xhtml+xml", "text/plain")
RECORD_COLUMNS = (
    "warc_type string, record_id string, refers_to string, target_uri string, date string, "
    "content_type string, block string, block_digest string, source_payload_digest string"
)

_UNSEEN = re.compile(r"<(script|style|noscript|template)\b.*?(?:</\1\s*>|\Z)|<!--.*?(?:-->|\Z)", re.S | re.I)
_BREAKS = re.compile(
    r"</?(?:p|div|br|li|ul|ol|dl|dt|dd|tr|table|h[1-6]|title|head|body|nav|article|section|header|footer|aside|main|pre|blockquote|form|hr)\b[^>]*(?:>|\Z)",
    re.I,
)
_TAG = re.compile(r"</?[a-zA-Z!?][^>]*(?:>|\Z)")
_BLANKS = re.compile(r"[^\S\n]+")
_LINE_ENDS = re.compile(r" ?\n[ \n]*")
_CHARSET = re.compile(r"charset=[\"']?([\w-]+)", re.I)


def page_text(page: str) -> str:
    """The visible text of an HTML page, one line per block element; a tag that is never closed ends the text."""
    page = _UNSEEN.sub(" ", page)
    page = _TAG.sub("", _BREAKS.sub("\n", page.replace("\r", " ").replace("\n", " ")))
    return _LINE_ENDS.sub("\n", _BLANKS.sub(" ", html.unescape(page))).strip()


def digest(block: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()


def split_http(message: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """Status line, headers in order and payload of an HTTP message; a message without a blank line has no payload."""
    head, _, payload = message.partition(b"\r\n\r\n")
    status, *lines = head.decode("latin-1").split("\r\n")
    return status, [(k.strip(), v.strip()) for k, _, v in (x.partition(":") for x in lines) if k.strip()], payload


def _decoded(payload: bytes, headers: dict[str, str]) -> str | None:
    """The payload as text, or None if its encoding can't be undone."""
    encoding = headers.get("content-encoding", "").lower()
    try:
        if encoding in ("gzip", "x-gzip"):
            payload = gzip.decompress(payload)
        elif encoding == "deflate":
            payload = zlib.decompress(payload)
        elif encoding not in ("", "identity"):
            return None
    except (OSError, EOFError, zlib.error):
        return None
    named = _CHARSET.search(headers.get("content-type", ""))
    try:
        return payload.decode(named[1] if named else "utf-8", "replace")
    except LookupError:
        return payload.decode("utf-8", "replace")


def _record(kind: str, source: tuple, content_type: str, block: str, payload_digest: str) -> tuple:
    record_id, uri, date = source
    own = f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{record_id} {uri} {kind}').urn}>"
    return (kind, own, record_id, uri, date, content_type, block, digest(block.encode("utf-8", "replace")), payload_digest)


def _derived(record_id: str | None, uri: str | None, date: str | None, message: bytes | None) -> Iterator[tuple]:
    status, headers, payload = split_http(bytes(message or b""))
    source, found = (record_id, uri, date), digest(payload)
    fields = [("http-status", status), *((f"http-header-{k.lower()}", v) for k, v in headers), ("payload-digest", found), ("payload-length", str(len(payload)))]
    yield _record("metadata", source, "application/warc-fields", "".join(f"{k}: {v}\r\n" for k, v in fields), found)
    named = {k.lower(): v for k, v in headers}
    kind = named.get("content-type", "").split(";")[0].strip().lower()
    if kind in READABLE and (text := _decoded(payload, named)) is not None:
        yield _record("conversion", source, "text/plain; charset=utf-8", text if kind == "text/plain" else page_text(text), found)


def derived_records(responses: DataFrame) -> DataFrame:
    """The metadata and conversion records of response records.

    ``responses`` holds ``record_id``, ``target_uri``, ``date`` (string) and
    ``block`` (binary, the HTTP message). A null or empty block gives a metadata
    record with an empty status; a page that isn't text, or whose content
    encoding can't be undone, gives metadata only. Repeated rows give repeated
    records with equal ids. Other columns are ignored.
    """

    def derive(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [x.split()[0] for x in RECORD_COLUMNS.split(", ")]
        for batch in batches:
            rows = [x for row in batch.itertuples(index=False, name=None) for x in _derived(*row)]
            yield pd.DataFrame(rows, columns=names, dtype=object)

    picked = responses.select("record_id", "target_uri", "date", F.col("block").cast("binary"))
    return picked.mapInPandas(derive, RECORD_COLUMNS)


def write_warc(records: DataFrame, path: str) -> None:
    """Write derived records as gzip-compressed WARC 1.1 files, one per partition, into the new folder ``path``."""
    header = lambda name, value: F.when(value.isNotNull(), F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))).otherwise("")
    head = F.concat(
        F.lit("WARC/1.1\r\n"),
        *[
            header(name, F.col(column).cast("string"))
            for name, column in {
                "WARC-Type": "warc_type",
                "WARC-Record-ID": "record_id",
                "WARC-Refers-To": "refers_to",
                "WARC-Target-URI": "target_uri",
                "WARC-Date": "date",
                "WARC-Block-Digest": "block_digest",
                "Source-Payload-Digest": "source_payload_digest",
                "Content-Type": "content_type",
            }.items()
        ],
        F.lit("Content-Length: "),
        F.octet_length("block").cast("string"),
        F.lit("\r\n\r\n"),
    )
    records.select(F.concat(head, F.col("block"))).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)
