"""Web archives: pages written as WARC records and read back.

Each task writes one archive, a gzip member per record. The reader streams an
archive: it inflates member after member in small steps, frames each record by
its content length, and checks the SHA-1 digests of block and payload, if it has them, as the
bytes pass. Records of any type are read, also from archives of other writers. Pages with equal large payloads are stored once; the others become revisit
records that keep the HTTP header and refer to the stored one.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators.joins import spread_join
from ledgerloom.session import shared_dir, use_checkpoints
from ledgerloom.sources.tables import table_path

_STEP = 1 << 18
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_ID = "urn:page:"


class ArchiveError(ValueError):
    """An archive that is cut short, badly framed or damaged."""


class Record(NamedTuple):
    """A record's headers by lower-case name, and its payload's size, digest and bytes.

    Of a revisit, size and digest are what its headers say, None if they do not.
    """

    headers: dict[str, str]
    payload_bytes: int | None
    payload_digest: str | None
    payload: bytes | None


def open_store(path: str):
    """File system and plain path of a location such as ``/x``, ``file:/x`` or ``s3://x``."""
    from pyarrow import fs

    if local := re.match(r"(?:file:(?://)?)?(/.*)$", path):
        return fs.LocalFileSystem(), local[1]
    return fs.FileSystem.from_uri(path)


def record_bytes(page: str, url: str | None, payload: bytes, digest: str,
                 refers_to: str | None, when: str) -> bytes:
    """One record as a gzip member; a revisit leaves its payload out."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if refers_to is not None else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: <{_ID}{page}>", f"WARC-Date: {when}"]
    if url:
        lines.append("WARC-Target-URI: " + quote(url, safe="!#$%&'()*+,/:;=?@[]~"))
    if refers_to is not None:
        lines += [f"WARC-Profile: {_REVISIT}", f"WARC-Refers-To: <{_ID}{refers_to}>"]
    lines += [f"WARC-Payload-Digest: sha1:{digest}",
              f"WARC-Block-Digest: sha1:{hashlib.sha1(block).hexdigest()}",
              "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    member = zlib.compressobj(4, zlib.DEFLATED, 31)
    whole = "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"
    return member.compress(whole) + member.flush()


def _members(stream: BinaryIO) -> Iterator[Iterator[bytes]]:
    """The gzip members of a stream, each as an iterator of inflated pieces."""
    pending = stream.read(_STEP)

    def pieces() -> Iterator[bytes]:
        nonlocal pending
        inflate = zlib.decompressobj(31)
        while not inflate.eof:
            if not pending and not (pending := stream.read(_STEP)):
                raise ArchiveError("the archive ends inside a record")
            try:
                yield inflate.decompress(pending, _STEP)
            except zlib.error as e:
                raise ArchiveError(f"damaged gzip member: {e}") from e
            pending = inflate.unused_data if inflate.eof else inflate.unconsumed_tail
        pending = pending or stream.read(_STEP)

    while pending:
        yield pieces()


def _head(pieces: Iterator[bytes], start: bytes) -> tuple[list[str], bytes]:
    """Lines up to the first empty one, and what was read beyond it."""
    held = start
    while b"\r\n\r\n" not in held:
        if (more := next(pieces, None)) is None:
            raise ArchiveError("a header does not end")
        held += more
    head, _, rest = held.partition(b"\r\n\r\n")
    return head.decode("utf-8").split("\r\n"), rest


def _fields(lines: list[str]) -> dict[str, str]:
    return {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines[1:])}


def _sha1(headers: dict[str, str], name: str) -> str | None:
    """A SHA-1 digest from the headers in hex; many archives write it in base 32."""
    kind, _, digest = headers.get(name, "").partition(":")
    if kind.lower() not in ("sha1", "sha-1"):
        return None
    return base64.b32decode(digest.upper()).hex() if len(digest) == 32 else digest.lower()


def read_records(stream: BinaryIO, payloads: bool = True) -> Iterator[Record]:
    """Read an archive from start to end, verifying every record.

    The payload of an HTTP message is what follows its header, and that of any other
    record is its whole block.
    """
    for pieces in _members(stream):
        lines, rest = _head(pieces, b"")
        if not lines[0].startswith("WARC/"):
            raise ArchiveError(f"not a record: {lines[0][:40]!r}")
        headers = _fields(lines)
        try:
            left = int(headers["content-length"])
        except (KeyError, ValueError):
            raise ArchiveError("a record without a content length") from None
        block, content, kept, size, http = hashlib.sha1(), hashlib.sha1(), [], 0, b""
        in_payload, stated = not headers.get("content-type", "").startswith("application/http"), None
        while left:
            if not rest and (rest := next(pieces, None)) is None:
                raise ArchiveError("a record is shorter than its content length")
            part, rest = rest[:left], rest[left:]
            left -= len(part)
            block.update(part)
            if not in_payload:
                http += part
                if b"\r\n\r\n" not in http:
                    continue
                head, _, part = http.partition(b"\r\n\r\n")
                length = _fields(head.decode("latin-1").split("\r\n")).get("content-length", "")
                stated = int(length) if length.isdecimal() else None
                in_payload = True
            content.update(part)
            size += len(part)
            if payloads:
                kept.append(part)
        if rest + b"".join(pieces) != b"\r\n\r\n":
            raise ArchiveError("a record is longer than its content length")
        name = headers.get("warc-record-id")
        if _sha1(headers, "warc-block-digest") not in (None, block.hexdigest()):
            raise ArchiveError(f"wrong block digest in {name}")
        digest = _sha1(headers, "warc-payload-digest")
        if headers.get("warc-type") == "revisit":
            yield Record(headers, stated, digest, None)
            continue
        if digest not in (None, content.hexdigest()):
            raise ArchiveError(f"wrong payload digest in {name}")
        yield Record(headers, size, content.hexdigest(), b"".join(kept) if payloads else None)


def with_originals(pages: DataFrame, key: str, payload: str, least: int) -> DataFrame:
    """Append ``digest`` and ``refers_to``.

    Among equal payloads of at least ``least`` bytes the row with the largest key
    is stored and the others refer to it; NULL keys are never stored for others.
    """
    sized = pages.withColumn("digest", F.sha1(F.coalesce(payload, F.lit(""))))
    large = sized.where(F.octet_length(payload) >= least).groupBy("digest").agg(
        F.max(key).alias("_stored"), F.count(F.lit(1)).alias("_n")).where("_n > 1").drop("_n")
    return spread_join(sized, large, "digest").withColumn(
        "refers_to", F.when(F.col("_stored") != F.col(key), F.col("_stored"))).drop("_stored")


def write_archives(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url",
                   payload: str = "html", least: int = 1000,
                   when: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write one archive per task into ``folder`` and return their ``path`` and ``records``.

    Only listed archives are complete; a task that was run again leaves an unlisted
    file. A NULL payload is written as an empty one.
    """
    use_checkpoints(pages.sparkSession)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, base = open_store(folder)
        store.create_dir(base, recursive=True)
        name, n = f"{base}/{uuid.uuid4().hex}.warc.gz", 0
        with store.open_output_stream(name, compression=None) as out:
            for batch in batches:
                for row in batch.itertuples(index=False):
                    out.write(record_bytes(row.key or "", row.url, (row.payload or "").encode(),
                                           row.digest, row.refers_to, when))
                n += len(batch)
        yield pd.DataFrame({"path": [name], "records": [n]})

    rows = with_originals(pages.select(F.col(key).alias("key"), F.col(url).alias("url"),
                                       F.col(payload).alias("payload")), "key", "payload", least)
    return rows.withColumns({"key": F.col("key").cast("string"),
                             "refers_to": F.col("refers_to").cast("string")}).mapInPandas(
        write, "path string, records long").checkpoint()


def read_archives(archives: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """Read the archives listed in ``path``; one row per record, in one task per archive."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, _ = open_store(folder)
        fields = ["record_id", "record_type", "refers_to", "url", "payload_bytes", "payload_digest", "payload"]
        for path in (p for batch in batches for p in batch["path"]):
            rows, held = [], 0
            with store.open_input_stream(path, compression=None) as stream:
                for r in read_records(stream, payloads):
                    ident = lambda name: (r.headers.get(name) or "<>")[1:-1].removeprefix(_ID) or None
                    rows.append((ident("warc-record-id"), r.headers.get("warc-type"), ident("warc-refers-to"),
                                 r.headers.get("warc-target-uri"), r.payload_bytes, r.payload_digest, r.payload))
                    held += len(r.payload or b"") + 200
                    if held > 1 << 24:
                        yield pd.DataFrame(rows, columns=fields)
                        rows, held = [], 0
            yield pd.DataFrame(rows, columns=fields)

    return archives.select("path").mapInPandas(
        read, "record_id string, record_type string, refers_to string, url string, "
              "payload_bytes long, payload_digest string, payload binary")


def archive_job(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages, read the archives back and list their records."""
    pages = spark.read.parquet(table_path(root, "pages"))
    folder = f"{shared_dir(spark)}/archives/{uuid.uuid4().hex}"
    records = read_archives(write_archives(pages, folder), folder, payloads=False)
    kind = pages.schema["page_id"].dataType
    return records.select(F.col("record_id").cast(kind).alias("page_id"), "payload_bytes",
                          "payload_digest", "record_type", F.col("refers_to").cast(kind).alias("refers_to"))
