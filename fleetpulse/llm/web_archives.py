"""Web pages in WARC files inside ZIP archives, written and read in parallel.

An archive is a ZIP file (the WACZ layout) whose members are stored, not
compressed: ``archive/data.warc.gz``, in which each record is a gzip member of
its own, and ``indexes/index.cdxj``, one line per record with its place.  A
reader needs the ZIP directory at the end of the file and the index to know where
every record is; it then reads just those bytes.  Large archives are so shared
among many tasks, and nothing is ever unpacked to disk.
"""

from __future__ import annotations

import hashlib
import io
import json
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from itertools import chain

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.config import new_output_dir, table_path
from fleetpulse.llm.tables import stored

WARC_MEMBER, INDEX_MEMBER = "archive/data.warc.gz", "indexes/index.cdxj"
# Pages with equal payloads of at least this many bytes are stored once.
MIN_REVISIT_BYTES = 1000
# A payload on more pages than this is hot: its pages need no shuffle to find the stored one.
HOT_COPIES, MAX_HOT = 10_000, 100_000
# Bytes of records after which a task starts another archive, and that one task reads at a time.
ARCHIVE_BYTES = 1 << 30
BLOCK_BYTES = 4 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# ZIP structures: the signature, the fields used here, and the size.
_END, _END64, _LOCATOR64, _ENTRY, _LOCAL = b"PK\5\6", b"PK\6\6", b"PK\6\7", b"PK\1\2", b"PK\3\4"
_MAX_COMMENT = 1 << 16


@dataclass(frozen=True)
class Member:
    """A file in a ZIP archive: its name, compression (0: stored) and place."""

    name: str
    method: int
    start: int
    size: int


def _open(path: str, write: bool = False):
    """A file in any storage that Arrow knows: local, HDFS, S3 and others."""
    system, inner = fs.FileSystem.from_uri(path)
    if not write:
        return system.open_input_file(inner)
    system.create_dir(inner.rsplit("/", 1)[0], recursive=True)
    return system.open_output_stream(inner)


# Writing


def _record(headers: list[tuple[str, object]], content: bytes) -> bytes:
    lines = ["WARC/1.1", *[f"{name}: {value}" for name, value in headers], f"Content-Length: {len(content)}"]
    whole = "\r\n".join(lines).encode() + b"\r\n\r\n" + content + b"\r\n\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(whole) + packer.flush()


def page_record(
    page_id: str | None, url: str, payload: bytes, size: int, digest: str, refers_to: str | None, written: str
) -> bytes:
    """The record of one page: a response with its payload, or a revisit that
    names the response holding the same payload."""
    answer = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    is_revisit = refers_to is not None
    headers = [
        ("WARC-Type", "revisit" if is_revisit else "response"),
        ("WARC-Record-ID", f"<urn:page:{page_id or ''}>"),
        ("WARC-Date", written),
        ("WARC-Target-URI", url),
        ("WARC-Payload-Digest", f"sha1:{digest}"),
        ("Content-Type", "application/http; msgtype=response"),
    ]
    if is_revisit:
        headers += [("WARC-Refers-To", f"<urn:page:{refers_to}>"), ("WARC-Profile", PROFILE)]
    return _record(headers, answer if is_revisit else answer + payload)


def write_archive(path: str, records: Iterable[tuple[str, bytes]], max_bytes: int = ARCHIVE_BYTES) -> int:
    """Write records, each with its address, to one archive until it holds
    ``max_bytes``; returns how many.  Only the index is kept in memory."""
    index, at, count = io.StringIO(), 0, 0
    with _open(path, write=True) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as archive:
        with archive.open(WARC_MEMBER, "w", force_zip64=True) as member:
            for url, record in records:
                member.write(record)
                index.write(f"{url} {json.dumps({'offset': at, 'length': len(record)})}\n")
                at, count = at + len(record), count + 1
                if at >= max_bytes:
                    break
        archive.writestr(INDEX_MEMBER, index.getvalue())
    return count


def find_revisits(pages: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Pages with their payload's size and SHA-1 and, for all but the one with
    the largest page_id of those with equal payloads of at least ``min_bytes``,
    that page's id as refers_to."""
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    measured = pages.select(
        "page_id",
        "url",
        payload.alias("payload"),
        F.octet_length(payload).cast("long").alias("payload_bytes"),
        F.sha1(payload).alias("digest"),
    )
    large = F.col("payload_bytes") >= min_bytes
    repeated = stored(
        measured.where(large).groupBy("digest")
        .agg(F.max("page_id").alias("first_id"), F.count("*").alias("copies")).where("copies > 1"),
        "repeated_payloads",
    )
    # Few payloads can be hot, so each task gets them all; the others have few pages each.
    copies = repeated.agg(F.sum("copies")).first()[0] or 0
    hot = F.col("copies") > max(HOT_COPIES, copies // MAX_HOT)
    known = F.broadcast(repeated.where(hot).select("digest", F.col("first_id").alias("hot_id")))
    others = repeated.where(~hot).select(F.col("digest").alias("key"), "first_id")
    marked = measured.join(known, "digest", "left")
    # Pages that need no partner are spread by their ids instead of their payload's digest.
    spread = F.concat(F.lit("-"), F.xxhash64("page_id", "url").cast("string"))
    key = F.when(F.col("hot_id").isNull() & large, F.col("digest")).otherwise(spread)
    found = marked.withColumn("key", key).join(others, "key", "left")
    response = F.coalesce("hot_id", "first_id")
    return found.select(
        "page_id",
        "url",
        "payload",
        "payload_bytes",
        "digest",
        F.when(~response.eqNullSafe(F.col("page_id")), response).alias("refers_to"),
    )


def write_archives(
    pages: DataFrame, path: str, min_bytes: int = MIN_REVISIT_BYTES, max_bytes: int = ARCHIVE_BYTES
) -> DataFrame:
    """Write a record for every page (page_id, url, html) into archives below
    ``path`` and return the archives' paths.

    Null html is an empty payload.  A payload of at least ``min_bytes`` is stored
    once: see ``find_revisits``; pages that share the largest id all hold it.
    A page without an id can be a revisit, but nothing refers to it.  An empty
    table gives no archive.  A task that runs again writes new files; only those
    of the attempt that succeeded are listed.
    """
    written = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def records():
            for batch in batches:
                for page_id, url, *content in batch.itertuples(index=False, name=None):
                    address = "".join((url or "urn:none").split())
                    yield address, page_record(page_id, address, *content, written)

        waiting = records()
        for first in waiting:
            name = f"{path}/pages-{uuid.uuid4().hex}.wacz"
            count = write_archive(name, chain([first], waiting), max_bytes)
            yield pd.DataFrame({"path": [name], "records": [count]})

    # Ids travel as text: a column of numbers with nulls would lose digits.
    found = find_revisits(pages, min_bytes).select(
        F.col("page_id").cast("string"), "url", "payload", "payload_bytes", "digest", F.col("refers_to").cast("string")
    )
    return stored(found.mapInPandas(write, "path string, records long"), "archive_list")


# Reading


def members(file) -> list[Member]:
    """Members of a ZIP archive from its directory, with ZIP64 sizes and places.
    Reads the end of the file and the directory, nothing else but each member's
    own short header."""
    length = file.size()
    tail_start = max(0, length - _MAX_COMMENT - 22 - 20)
    file.seek(tail_start)
    tail = file.read(length - tail_start)
    end = tail.rfind(_END)
    if end < 0:
        raise ValueError("no ZIP directory at the end of the file")
    count, size, start = struct.unpack_from("<10xHLL", tail, end)
    if end >= 20 and tail[end - 20 : end - 16] == _LOCATOR64:
        file.seek(struct.unpack_from("<8xQ", tail, end - 20)[0])
        found = file.read(56)
        if found[:4] != _END64:
            raise ValueError("damaged ZIP64 directory")
        count, size, start = struct.unpack_from("<32xQQQ", found)
    file.seek(start)
    directory, at, out = file.read(size), 0, []
    for _ in range(count):
        if directory[at : at + 4] != _ENTRY:
            raise ValueError("damaged ZIP directory")
        method, packed, full, name_size, extra_size, note_size, place = struct.unpack_from("<10xH8xLLHHH8xL", directory, at)
        name = directory[at + 46 : at + 46 + name_size].decode()
        extra = directory[at + 46 + name_size : at + 46 + name_size + extra_size]
        # The ZIP64 field holds, in this order, just the values that did not fit.
        while len(extra) >= 4:
            kind, field_size = struct.unpack_from("<HH", extra)
            values = iter(struct.unpack_from(f"<{field_size // 8}Q", extra, 4)) if kind == 1 else None
            if values:
                full = next(values) if full == 0xFFFFFFFF else full
                packed = next(values) if packed == 0xFFFFFFFF else packed
                place = next(values) if place == 0xFFFFFFFF else place
            extra = extra[4 + field_size :]
        file.seek(place)
        header = file.read(30)
        if header[:4] != _LOCAL:
            raise ValueError(f"damaged header of {name}")
        out.append(Member(name, method, place + 30 + sum(struct.unpack_from("<26xHH", header)), packed))
        at += 46 + name_size + extra_size + note_size
    return out


def record_blocks(path: str, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, list[int]]]:
    """Runs of records in an archive, of about ``block_bytes`` or one record: the
    place where each starts and the lengths of its records, from the index."""
    with _open(path) as file:
        found = {member.name: member for member in members(file)}
        warc, index = found.get(WARC_MEMBER), found.get(INDEX_MEMBER)
        if warc is None or index is None or warc.method or index.method:
            raise ValueError(f"{path} lacks a stored {WARC_MEMBER} or {INDEX_MEMBER}")
        file.seek(index.start)
        start, size, lengths = warc.start, 0, []
        for line in io.BytesIO(file.read(index.size)):
            lengths.append(json.loads(line[line.rindex(b"{") :])["length"])
            size += lengths[-1]
            if size >= block_bytes:
                yield start, lengths
                start, size, lengths = start + size, 0, []
        if lengths:
            yield start, lengths


def _headers(block: bytes) -> dict[str, str]:
    """Named lines below the first, names in lower case."""
    lines = block.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def parse_record(packed: bytes, with_payload: bool = True) -> tuple:
    """One page's record, from its gzip member, as a row of ``read_archives``."""
    head, _, rest = zlib.decompress(packed, 31).partition(b"\r\n\r\n")
    headers = _headers(head)
    http, _, payload = rest[: int(headers["content-length"])].partition(b"\r\n\r\n")
    digest = headers["warc-payload-digest"].removeprefix("sha1:")
    page_id = headers["warc-record-id"][len("<urn:page:") : -1] or None
    fixed = (page_id, headers["warc-target-uri"], headers["warc-type"])
    if headers["warc-type"] == "revisit":
        refers_to = headers["warc-refers-to"][len("<urn:page:") : -1]
        return *fixed, refers_to, int(_headers(http)["content-length"]), digest, None
    if hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"damaged payload of page {page_id}")
    return *fixed, None, len(payload), digest, payload if with_payload else None


def read_archives(archives: DataFrame, with_payload: bool = True, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Records of the archives whose paths are in the column ``path``.

    Returns page_id, url, record_type, refers_to, payload_bytes and
    payload_digest (of the full payload, also where a revisit does not repeat it)
    and payload (null for revisits, or unless ``with_payload``).  A response whose
    payload does not match its digest is an error, as is an archive without the
    two stored members.
    """

    def locate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path in batch["path"]:
                for start, lengths in record_blocks(path, block_bytes):
                    yield pd.DataFrame({"path": [path], "start": [start], "lengths": [lengths]})

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, start, lengths in batch.itertuples(index=False, name=None):
                with _open(path) as file:
                    file.seek(start)
                    yield pd.DataFrame([parse_record(file.read(int(n)), with_payload) for n in lengths], columns=names)

    columns = "page_id string, url string, record_type string, refers_to string, payload_bytes long, payload_digest string, payload binary"
    names = [column.split()[0] for column in columns.split(", ")]
    blocks = stored(archives.select("path").mapInPandas(locate, "path string, start long, lengths array<long>"), "archive_blocks")
    cores = archives.sparkSession.sparkContext.defaultParallelism
    records = blocks.repartition(max(cores, blocks.count() // 16)).mapInPandas(read, columns)
    return records.withColumns({name: F.col(name).cast("long") for name in ("page_id", "refers_to")})


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to archives and read every record back."""
    pages = spark.read.parquet(table_path(tables_dir, "pages"))
    archives = write_archives(pages, new_output_dir(spark, "web_archives"))
    return read_archives(archives, with_payload=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
