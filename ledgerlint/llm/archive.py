"""Derived web archive records: plain text and metadata for each captured response.

Every response gives a ``conversion`` record with its text and a ``metadata`` record with its
source headers, digests and links. Both refer to the response by its record id and get ids of
their own that depend only on that id, so a second run gives the same records.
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
from urllib.parse import urljoin

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_HIDDEN = re.compile(r"<!--.*?-->|<(script|style|noscript|template|head)\b.*?</\1\s*>", re.DOTALL | re.IGNORECASE)
_BREAK = re.compile(r"</?(?:p|div|br|li|ul|ol|tr|table|h[1-6]|section|article|header|footer|nav|main|blockquote|pre|title)\b[^>]*>", re.IGNORECASE)
_TAG = re.compile(r"</?[a-zA-Z!?][^>]*>")
_TITLE = re.compile(r"<title\b[^>]*>([^<]*)", re.IGNORECASE)
_LINK = re.compile(r"""<a\b[^>]*?\bhref\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
_CHARSET = re.compile(r"charset\s*=\s*[\"']?([\w.:-]+)", re.IGNORECASE)

COLUMNS = "record_id string, record_type string, refers_to string, target_uri string, date string, content_type string, block_digest string, text string, record binary"


def digest(data: bytes) -> str:
    """A labelled digest as archives write it."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def split_response(block: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """Status line, headers and body of a stored HTTP response."""
    head, _, body = block.partition(b"\r\n\r\n")
    status, *lines = head.decode("latin-1").split("\r\n")
    pairs = (line.partition(":") for line in lines)
    return status, [(name.strip(), value.strip()) for name, _, value in pairs if name.strip()], body


def decoded_body(headers: list[tuple[str, str]], body: bytes) -> str:
    """The body as text, uncompressed; bytes that are not text in its charset are replaced."""
    named = {name.lower(): value for name, value in headers}
    if named.get("content-encoding", "").lower() in ("gzip", "x-gzip"):
        try:
            body = gzip.decompress(body)
        except (OSError, EOFError, zlib.error):
            return ""
    charset = _CHARSET.search(named.get("content-type", ""))
    try:
        return body.decode(charset[1] if charset else "utf-8", "replace")
    except LookupError:
        return body.decode("utf-8", "replace")


def plain_text(page: str) -> str:
    """The readable text of a page: one line per block, white space folded."""
    shown = _TAG.sub("", _BREAK.sub("\n", _HIDDEN.sub(" ", page)))
    lines = (" ".join(line.split()) for line in html.unescape(shown).split("\n"))
    return "\n".join(line for line in lines if line)


def _one_line(value: str) -> str:
    return " ".join(value.split())


def warc_record(fields: list[tuple[str, str | None]], block: bytes) -> bytes:
    """A serialised record; fields without a value are left out."""
    head = "".join(f"{name}: {_one_line(value)}\r\n" for name, value in fields if value)
    return f"WARC/1.1\r\n{head}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"


def read_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Fields and block of a serialised record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return fields, rest[: int(fields["Content-Length"])]


def derivatives(record_id: str | None, uri: str | None, date: str | None, block: bytes | None) -> Iterator[tuple]:
    """The metadata and the conversion record of a response."""
    block = bytes(block or b"")
    status, headers, body = split_response(block)
    page = decoded_body(headers, body)
    title = _TITLE.search(page)
    links = dict.fromkeys(html.unescape(next(filter(None, m.groups()), "")).strip() for m in _LINK.finditer(page))
    about = [("source-status", status), ("source-payload-digest", digest(body)), ("source-block-digest", digest(block))]
    about += [(f"source-header-{name.lower()}", value) for name, value in headers]
    about += [("title", html.unescape(title[1]))] if title else []
    about += [("outlink", _absolute(uri, link)) for link in links if link]
    metadata = "".join(f"{name}: {_one_line(value)}\r\n" for name, value in about).encode("utf-8", "replace")
    text = plain_text(page)
    for kind, content_type, data in (("metadata", "application/warc-fields", metadata), ("conversion", "text/plain; charset=utf-8", text.encode("utf-8", "replace"))):
        own = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{record_id or digest(block)}#{kind}')}>"
        fields = [
            ("WARC-Type", kind), ("WARC-Record-ID", own), ("WARC-Refers-To", record_id), ("WARC-Target-URI", uri),
            ("WARC-Date", date), ("WARC-Block-Digest", digest(data)), ("Content-Type", content_type),
        ]
        yield own, kind, record_id, uri, date, content_type, digest(data), data.decode(), warc_record(fields, data)


def _absolute(uri: str | None, link: str) -> str:
    try:
        return urljoin(uri or "", link)
    except ValueError:
        return link


def derived_records(responses: DataFrame) -> DataFrame:
    """Two records for each response (``record_id``, ``target_uri``, ``date``, ``block``).

    ``block`` is the whole HTTP response in bytes. Returns the main fields of each record, its
    text and the serialised ``record``. A null block counts as empty and gives empty text;
    a missing id, address or date is left out of the record. A response that is given twice
    gives its records twice. Other columns are not read.
    """

    def derive(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [row for source in batch.itertuples(index=False, name=None) for row in derivatives(*source)]
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in COLUMNS.split(", ")])

    return responses.select("record_id", "target_uri", F.col("date").cast("string"), F.col("block").cast("binary")).mapInPandas(derive, COLUMNS)
