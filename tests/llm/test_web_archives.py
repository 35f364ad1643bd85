"""Web archives: round trips, and the ZIP directory against the zipfile module."""

import hashlib
import io
import random
import zipfile

import pyarrow as pa
import pytest

from fleetpulse.llm import web_archives
from fleetpulse.llm.web_archives import members, read_archives, write_archives

SCHEMA = "page_id long, url string, html string, path string, payload int, key string"


def _pages(spark, rows):
    return spark.createDataFrame([(i, url, html, "x", 1, "y") for i, url, html in rows], SCHEMA)


def test_pages_come_back_as_written(spark, scratch, monkeypatch):
    rng = random.Random(1)
    # Pages made up for the test: many are copies, some are short, odd or empty.
    bodies = ["é" * 500, "a" * 999, "b" * 1000, "<p>\r\n\r\n</p>\n" * 100, "z" * 300_000, "", None]
    rows = [(i, f"https://site.example/{i} ä\n", rng.choice(bodies)) for i in rng.sample(range(10**15), 200)]
    rows += [(None, None, "b" * 1000), (None, None, "only here " * 200), (7, None, "twice " * 300), (7, None, "twice " * 300)]
    monkeypatch.setattr(web_archives, "HOT_COPIES", 30)
    archives = write_archives(_pages(spark, rows), f"{scratch}/archives", max_bytes=3000)
    got = read_archives(archives, block_bytes=1000).collect()
    assert archives.agg({"records": "sum"}).first()[0] == len(got) == len(rows)

    expected = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        same = [other for other, _, body in rows if (body or "").encode() == payload and other is not None]
        first = max(same, default=None) if len(payload) >= 1000 else page_id
        refers_to = first if first != page_id else None
        kind = "response" if refers_to is None else "revisit"
        digest = hashlib.sha1(payload).hexdigest()
        expected.append((page_id, kind, refers_to, len(payload), digest, payload if refers_to is None else None))
    columns = ("page_id", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload")
    found = [tuple(bytes(r[c]) if isinstance(r[c], bytearray) else r[c] for c in columns) for r in got]
    assert sorted(found, key=repr) == sorted(expected, key=repr)


def test_an_empty_table_gives_no_archive(spark, scratch):
    archives = write_archives(_pages(spark, []), f"{scratch}/none")
    assert archives.count() == read_archives(archives).count() == 0


@pytest.mark.parametrize("limit", [None, 50])
@pytest.mark.parametrize("count", [3, 66_000])
def test_zip_directories_with_and_without_zip64(monkeypatch, limit, count):
    if limit:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", limit)  # so that small files get ZIP64 fields
    data = io.BytesIO()
    with zipfile.ZipFile(data, "w") as archive:
        for i in range(count):
            archive.writestr(f"é/{i}", b"x" * (i % 90), zipfile.ZIP_DEFLATED if i == 1 else zipfile.ZIP_STORED)
        archive.comment = b"a comment"
    found = members(pa.BufferReader(data.getvalue()))
    for member, info in zip(found, zipfile.ZipFile(data).infolist(), strict=True):
        assert (member.name, member.method, member.size) == (info.filename, info.compress_type, info.compress_size)
        if not member.method:
            assert data.getvalue()[member.start : member.start + member.size] == b"x" * info.file_size


def test_a_file_that_is_no_archive_is_refused():
    with pytest.raises(ValueError):
        members(pa.BufferReader(b"plain text"))
