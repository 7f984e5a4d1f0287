"""Derived WARC records: metadata and plain-text conversion of archived responses.

Every response gives a ``metadata`` record that describes it and a
``conversion`` record with its text.  Both name the response they come from in
``WARC-Refers-To``, keep its target, date and digests, and carry identifiers
that follow from the response's, so that a repeated run writes equal records.
"""

from __future__ import annotations

import base64
import hashlib
import html
import json
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SKIPPED = re.compile(r"<(script|style|noscript|template|head)\b.*?</\1\s*>|<!--.*?-->", re.S | re.I)
_TITLE = re.compile(r"<title\b[^>]*>(.*?)</title", re.S | re.I)
_LINK = re.compile(r"""<a\b[^>]*?\bhref\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_BREAK = re.compile(r"</?(?:p|div|br|li|ul|ol|h[1-6]|tr|table|section|article|header|footer|nav|pre|blockquote)\b[^>]*>", re.I)
_TAG = re.compile(r"<[!/?a-zA-Z][^>]*>")
_SPACE = re.compile(r"[^\S\n]+")

RECORD = """record_type string, record_id string, refers_to string, target_uri string, date string,
            content_type string, block_digest string, source_payload_digest string, record binary"""


def page_text(page: str) -> str:
    """Readable text of an HTML page: one line per block, without scripts, styles and tags."""
    text = _TAG.sub("", _BREAK.sub("\n", _SKIPPED.sub(" ", page)))
    lines = (" ".join(line.split()) for line in html.unescape(text).split("\n"))
    return "\n".join(filter(None, lines))


def digest(block: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()


Headers = list[tuple[str, str]]


def split_response(block: bytes) -> tuple[str, Headers, bytes]:
    """Status line, headers in their order, repeated ones included, and body of an HTTP response."""
    head, _, body = block.partition(b"\r\n\r\n")
    status, *lines = head.decode("latin-1").split("\r\n")
    headers = [(name.strip(), value.strip()) for name, found, value in (x.partition(":") for x in lines) if found]
    return status, headers, body


def _values(headers: Headers, name: str) -> list[str]:
    """The comma-separated values of all headers of one name, in lower case."""
    return [v.strip().lower() for k, value in headers if k.lower() == name for v in value.split(",") if v.strip()]


def join_chunks(body: bytes) -> bytes:
    """Body of a chunked transfer; one that is not chunked after all stays as it is."""
    parts, at = [], 0
    while (end := body.find(b"\r\n", at)) >= 0:
        size = body[at:end].partition(b";")[0].strip()
        if not re.fullmatch(rb"[0-9a-fA-F]+", size):
            return b"".join(parts) if parts else body
        if not (length := int(size, 16)):
            return b"".join(parts)
        parts.append(body[end + 2:end + 2 + length])
        at = end + 2 + length + 2
    return b"".join(parts) if parts else body


def _inflate(data: bytes, window: int) -> bytes:
    """Unpack all members of a zlib or gzip stream; of a broken one, what comes before the fault."""
    parts = []
    while data:
        member = zlib.decompressobj(window)
        try:
            parts.append(member.decompress(data))
        except zlib.error:
            break
        data = member.unused_data
    return b"".join(parts)


def unpack(payload: bytes, encodings: list[str]) -> bytes | None:
    """Undo content encodings, the last one first; None when one of them is unknown or broken.

    Archives often store an unpacked body under its old headers, so data
    without the mark of its encoding is taken as it is.
    """
    for encoding in reversed(encodings):
        if encoding in ("gzip", "x-gzip"):
            payload = _inflate(payload, 31) if payload[:2] == b"\x1f\x8b" else payload
        elif encoding == "deflate":
            payload = _inflate(payload, 15) or _inflate(payload, -15) or payload
        elif encoding == "zstd":
            if payload[:4] == b"\x28\xb5\x2f\xfd":
                try:
                    payload = zstandard.ZstdDecompressor().decompressobj().decompress(payload)
                except zstandard.ZstdError:
                    return None
        elif encoding != "identity":
            return None
    return payload


def _charset(headers: Headers) -> str:
    kind = next((v for k, v in headers if k.lower() == "content-type"), "")
    found = re.search(r"charset=\"?([\w-]+)", kind, re.I)
    try:
        return "".encode(name := found[1] if found else "utf-8") and name or name
    except LookupError:
        return "utf-8"


def serialise(fields: dict[str, str | None], block: bytes) -> bytes:
    """A WARC record; fields without a value are left out."""
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def derive(record_id: str | None, uri: str | None, date: str | None, block: bytes | None) -> list[dict]:
    """The metadata and the conversion record of one response."""
    block = block or b""
    status, headers, payload = split_response(block)
    if "chunked" in _values(headers, "transfer-encoding"):
        payload = join_chunks(payload)
    page = (unpack(payload, _values(headers, "content-encoding")) or b"").decode(_charset(headers), "replace")
    payload_digest = digest(payload)
    title = _TITLE.search(page)
    about = {
        "status": status, "http-headers": headers, "payload-length": len(payload),
        "payload-digest": payload_digest, "block-digest": digest(block),
        "title": _SPACE.sub(" ", html.unescape(title[1])).strip() if title else None,
        "links": [html.unescape(next(filter(None, x), "")) for x in _LINK.findall(page)],
    }
    # Without an identifier, the response is known by where, when and what it was.
    source = record_id if record_id is not None else f"{uri} {date} {about['block-digest']}"
    out = []
    for kind, mime, content in (
            ("metadata", "application/json", json.dumps(about, ensure_ascii=False).encode()),
            ("conversion", "text/plain", page_text(page).encode("utf-8", "replace"))):
        own = f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{source}#{kind}').urn}>"
        fields = {
            "WARC-Type": kind, "WARC-Record-ID": own, "WARC-Refers-To": record_id,
            "WARC-Target-URI": uri, "WARC-Date": date, "WARC-Block-Digest": digest(content),
            "Content-Type": mime, "Content-Length": str(len(content)),
        }
        out.append({
            "record_type": kind, "record_id": own, "refers_to": record_id, "target_uri": uri, "date": date,
            "content_type": mime, "block_digest": fields["WARC-Block-Digest"],
            "source_payload_digest": payload_digest, "record": serialise(fields, content)})
    return out


def build_derivatives(responses: DataFrame) -> DataFrame:
    """Two records for each row (record_id, target_uri, date, block) of ``responses``.

    ``block`` is the HTTP response as archived.  Other columns of
    ``responses`` are ignored.  A null block counts as empty: its records have
    empty text, and so have those of a body whose encoding is unknown.  A null
    id, target or date is left out of the record; equal responses without an
    id give equal records.  An empty table gives none.
    """
    names = ["record_id", "target_uri", "date", "block"]
    fields = pa.schema([(x.split()[0], pa.binary() if x.endswith("binary") else pa.string())
                        for x in RECORD.split(",")])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, batch.num_rows, 512):
                rows = zip(*(batch.column(n)[lo:lo + 512].to_pylist() for n in names))
                yield pa.RecordBatch.from_pylist([r for row in rows for r in derive(*row)], fields)

    return responses.select(
        F.col("record_id").cast("string"), F.col("target_uri").cast("string"),
        F.col("date").cast("string"), F.col("block").cast("binary")).mapInArrow(build, RECORD)
