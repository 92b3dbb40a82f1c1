"""Derived records of a web archive: metadata and plain text for every response.

Each WARC response record gives two records of its own. The ``conversion`` record
holds the page's text; the ``metadata`` record holds the status and headers that the
server sent, the page's title, and the size and digest of what was received. Both name
the response in ``WARC-Refers-To``, keep its address and date, and carry digests of
their own blocks, so a derived archive can be traced back and checked on its own.

A response without a body gives an empty text. Records that are null, of another type,
or broken off before the end of their headers give nothing. Repeated records give the
same derived records, with the same ids, once per copy. Chunked and compressed bodies are
unpacked. A page is read in the charset that its headers or its first 1,024 bytes declare, or
else as UTF-8; bytes that don't fit become replacement characters.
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
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame

CRLF = "\r\n"
END_OF_RECORD = CRLF * 2

# A head isn't hidden as a whole, since pages may leave out its end tag: only these elements hold text in it.
_HIDDEN = {"script", "style", "noscript", "noframes", "template", "title"}
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "em", "font", "i", "kbd", "mark", "q", "s", "samp", "small",
           "span", "strong", "sub", "sup", "time", "u", "var", "wbr"}
_TAG_NAME = re.compile(r"/?[a-zA-Z][a-zA-Z0-9]*")
# A tag ends at the first > outside its quoted values.
_TAG_END = re.compile(r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+>""")
_CHARSET = re.compile(r"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE)
# Browsers read these names as the larger Windows code page.
_WINDOWS_1252 = {"iso-8859-1", "latin1", "latin-1", "us-ascii", "ascii"}
_TITLE = re.compile(r"<title[^>]*>([^<]*)", re.IGNORECASE)


class Response(NamedTuple):
    headers: dict[str, str]
    status: str
    http_headers: list[tuple[str, str]]
    body: bytes


def digest(block: bytes) -> str:
    """SHA-1 in base 32, the form that archives use."""
    return "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()


def _fields(lines: list[str]) -> list[tuple[str, str]]:
    return [(name.strip(), value.strip()) for name, colon, value in (line.partition(":") for line in lines) if colon]


def parse_response(record: bytes | None) -> Response | None:
    """Take a response record apart; None if it isn't one."""
    head, found, block = (record or b"").partition(b"\r\n\r\n")
    lines = head.decode("utf-8", "replace").split(CRLF)
    headers = {name.lower(): value for name, value in _fields(lines[1:])}
    if not found or not lines[0].startswith("WARC/") or headers.get("warc-type") != "response":
        return None
    if headers.get("content-length", "").isdecimal():
        block = block[:int(headers["content-length"])]
    http, found, body = block.partition(b"\r\n\r\n")
    if not found:
        return None
    status, *rest = http.decode("utf-8", "replace").split(CRLF)
    return Response(headers, status, _fields(rest), body)


def _unchunked(body: bytes) -> bytes:
    """Join the chunks of a body. One without chunk sizes stays as it is: some crawlers join them but keep the header."""
    parts, at = [], 0
    while at < len(body):
        line = body.find(b"\r\n", at, at + 1024)
        size = body[at:line].split(b";")[0].strip() if line >= 0 else b""
        if not re.fullmatch(rb"[0-9A-Fa-f]{1,15}", size):
            return b"".join(parts) if parts else body
        if int(size, 16) == 0:
            break
        parts.append(body[line + 2:line + 2 + int(size, 16)])
        at = line + 2 + int(size, 16) + 2
    return b"".join(parts)


def payload(source: Response) -> bytes:
    """The body as the server meant it, without chunk sizes and compression. What can't be unpacked stays as it is."""
    headers = {name.lower(): value.lower() for name, value in source.http_headers}
    body = _unchunked(source.body) if "chunked" in headers.get("transfer-encoding", "") else source.body
    packed = headers.get("content-encoding", "")
    # Servers send deflate with and without its header.
    for kind in {"gzip": [31], "x-gzip": [31], "deflate": [15, -15]}.get(packed, []):
        try:
            return zlib.decompressobj(kind).decompress(body)
        except zlib.error:
            continue
    return body


def decoded(source: Response) -> str:
    """The page as a string, in its declared charset."""
    body = payload(source)
    content_type = next((value for name, value in source.http_headers if name.lower() == "content-type"), "")
    declared = _CHARSET.search(content_type) or _CHARSET.search(body[:1024].decode("latin-1"))
    name = declared[1].lower() if declared else "utf-8"
    try:
        return body.decode("cp1252" if name in _WINDOWS_1252 else name, "replace")
    except (LookupError, UnicodeError):
        return body.decode("utf-8", "replace")


def page_text(page: str) -> str:
    """The visible text of a page, one line per block element. Reads the page once, so its
    time grows with its length even where tags are never closed."""
    out, hidden, comment, in_tag = [], "", False, False
    first, *parts = page.split("<")
    out.append(first)
    for part in parts:
        # Within a script or a style, only its end tag counts.
        if comment or part.startswith("!--") and hidden in ("", "template"):
            _, ended, text = part.partition("-->")
            comment = not ended
            if ended and not hidden:
                out.append(text)
            continue
        name = _TAG_NAME.match(part)
        if not name and not part.startswith("!"):
            if in_tag:
                _, ended, part = part.partition(">")
                in_tag = not ended
            else:
                part = "<" + part
            if not hidden:
                out.append(part)
            continue
        name = name[0].lower() if name else ""
        end = _TAG_END.match(part)
        in_tag, text = not end, part[end.end():] if end else ""
        if hidden:
            if name != "/" + hidden:
                continue
            hidden = ""
        elif name in _HIDDEN:
            hidden = name
            continue
        if name.lstrip("/") not in _INLINE:
            out.append("\n")
        out.append(text)
    lines = (" ".join(line.split()) for line in html.unescape("".join(out)).split("\n"))
    return "\n".join(line for line in lines if line)


def _record(kind: str, source: Response, content_type: str, block: str, more: list[tuple[str, str]]) -> dict:
    data = block.encode("utf-8", "replace")
    refers_to = source.headers.get("warc-record-id", "")
    block_digest = digest(data)
    record_id = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{refers_to} {kind} {block_digest}')}>"
    headers = [
        ("WARC-Type", kind), ("WARC-Record-ID", record_id), ("WARC-Refers-To", refers_to),
        ("WARC-Target-URI", source.headers.get("warc-target-uri", "")), ("WARC-Date", source.headers.get("warc-date", "")),
        *more, ("WARC-Block-Digest", block_digest), ("Content-Type", content_type), ("Content-Length", str(len(data)))]
    head = CRLF.join(["WARC/1.1", *(f"{name}: {value}" for name, value in headers if value)])
    return {"warc_type": kind, "record_id": record_id, "refers_to": refers_to, "target_uri": dict(headers)["WARC-Target-URI"],
            "block_digest": block_digest, "source_digest": source.headers.get("warc-payload-digest") or digest(source.body),
            "record": head + CRLF * 2 + data.decode()}


def derive(source: Response) -> list[dict]:
    """The conversion and the metadata record of one response."""
    page = decoded(source)
    text = _record("conversion", source, "text/plain; charset=utf-8", page_text(page), [])
    title = _TITLE.search(page)
    facts = [
        ("source-status", source.status), *((f"source-header-{name.lower()}", value) for name, value in source.http_headers),
        ("source-payload-digest", text["source_digest"]), ("source-payload-length", str(len(source.body))),
        ("title", " ".join(html.unescape(title[1]).split()) if title else "")]
    block = "".join(f"{name}: {value}{CRLF}" for name, value in facts)
    return [text, _record("metadata", source, "application/warc-fields", block, [("WARC-Concurrent-To", text["record_id"])])]


def derived_records(responses: DataFrame, key: str, record: str = "record") -> DataFrame:
    """The derived records of each response, with the column ``key`` of its row. ``record`` names
    the column that holds whole response records, as binary."""
    names = ["warc_type", "record_id", "refers_to", "target_uri", "block_digest", "source_digest", "record"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, len(batch), 500):
                some, rows, at = batch.slice(k, 500), [], []
                for i, value in enumerate(some.column("_record")):
                    source = parse_response(value.as_py())
                    found = derive(source) if source else []
                    rows += found
                    at += [i] * len(found)
                yield pa.RecordBatch.from_arrays(
                    [some.column("_key").take(pa.array(at, pa.int64())), *(pa.array([r[n] for r in rows], pa.string()) for n in names)],
                    ["_key", *names])

    kind = responses.schema[key].dataType.simpleString()
    return (responses.selectExpr(f"`{key}` as _key", f"cast(`{record}` as binary) as _record")
            .mapInArrow(run, f"_key {kind}, " + ", ".join(f"{n} string" for n in names)).withColumnRenamed("_key", key))


def write_archive(records: DataFrame, path: str) -> int:
    """Write the ``record`` column as WARC files, one per task, and return the number of records. Every
    record is compressed on its own, so that readers can start at any of them. ``path`` is a folder
    that all executors share. A task that is repeated replaces its own file."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, folder = fs.FileSystem.from_uri(path)
        task, n = TaskContext.get(), 0
        name = f"part-{task.partitionId():05d}.warc.gz"
        files.create_dir(folder)
        with files.open_output_stream(f"{folder}/_{task.taskAttemptId()}-{name}", compression=None) as out:
            for batch in batches:
                for record in batch.column("record"):
                    out.write(gzip.compress((record.as_py() + END_OF_RECORD).encode(), mtime=0))
                    n += 1
        files.move(f"{folder}/_{task.taskAttemptId()}-{name}", f"{folder}/{name}")
        yield pa.RecordBatch.from_arrays([pa.array([n])], ["n"])

    return records.select("record").where("record is not null").mapInArrow(write, "n bigint").groupBy().sum("n").first()[0] or 0
