"""WARC archives: round trips, and records that are not what they say."""

import base64
import hashlib
import io

import pytest
import zstandard

from tidemark.llm import warc
from tidemark.session import fresh_dir


def sha1(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def expected_records(pages, min_bytes=0):
    """What an archive of (id, url, payload) must give back."""
    smallest = {}
    for i, _, p in pages:
        smallest[p or b""] = min(i, smallest.get(p or b"", i))
    out = []
    for i, url, p in pages:
        p = p or b""
        first = smallest[p] if len(p) >= min_bytes else i
        out.append((f"urn:record:{i}", "response" if first == i else "revisit", url, len(p), sha1(p),
                    None if first == i else f"urn:record:{first}", p if first == i else None))
    return sorted(out, key=repr)


# pages made up for the test
PAGES = ([(i, f"http://a.example/{i}", f"<html><body class='page'><h1>{i}</h1><p>{'text ' * (i % 50)}</p></body></html>".encode())
          for i in range(600)]
         + [(1000 + i, f"http://b.example/{i}", b"<p>the same everywhere</p>") for i in range(300)]
         + [(2000, None, None), (2001, "http://c.example/", b""), (2002, "http://c.example/long", b"\r\n\r\nWARC/1.1\r\n" * 200_000),
            (2003, "http://c.example/bytes", bytes(range(256)) * 4 + warc.SEPARATOR.encode()), (7, "http://a.example/7", b"another page 7")])


@pytest.mark.parametrize("min_bytes", [0, 20])
def test_archives_give_back_what_was_written(spark, min_bytes):
    folder = fresh_dir(spark, "archives")
    df = spark.createDataFrame([(*p, "extra") for p in PAGES], "id long, url string, payload binary, digest string")
    warc.write(df, folder, min_bytes=min_bytes, archive_bytes=500_000, sample_bytes=20_000)
    got = sorted(((*r[:6], r[6] and bytes(r[6]) if r[6] is not None else None) for r in warc.read(spark, folder).collect()), key=repr)
    assert got == expected_records(PAGES, min_bytes)


def test_archives_lead_with_a_dictionary_and_hold_one_record_a_frame(spark):
    folder = fresh_dir(spark, "archives")
    warc.write(spark.createDataFrame(PAGES[:600], "id long, url string, payload binary"), folder)
    (archive,) = spark.read.format("binaryFile").load(folder).collect()
    source = io.BytesIO(bytes(archive.content))
    assert warc.read_dictionary(source).dict_id()
    source.seek(0)
    records = list(warc.read_frames(source))
    assert len(records) == 600 and all(r.startswith(b"WARC/1.1\r\n") for r in records)
    with pytest.raises(ValueError, match="cut off"):
        list(warc.read_frames(io.BytesIO(bytes(archive.content)[:-20])))


def test_archives_without_a_dictionary_or_separators_can_be_read():
    record = warc._record({"id": 1, "url": "http://a.example/a b\r\nX: y", "payload": b"abc", "size": 3,
                           "digest": hashlib.sha1(b"abc").hexdigest(), "first": None}, "2020-01-01T00:00:00Z")
    packed = zstandard.ZstdCompressor().compress(record)
    (back,) = {*warc.read_frames(io.BytesIO(packed * 3))}
    assert warc.parse_record(back) == ("urn:record:1", "response", "http://a.example/a%20b%0D%0AX:%20y", 3, sha1(b"abc"), None, b"abc")


@pytest.mark.parametrize("wrong, right, message", [
    (b"WARC/9.9", b"WARC/1.1", "not a WARC record"), (b"abd\r\n", b"abc\r\n", "digest"), (b"abcd\r\n", b"abc\r\n", "bytes"),
    (b"WARC-Day", b"WARC-Date", "lacks warc-date"), (b"\r\nContent-Length: 4\r\n\r\nabc", b"\r\nContent-Length: 3\r\n\r\nabc", "3 bytes instead of 4")])
def test_records_that_contradict_their_header_are_refused(wrong, right, message):
    record = warc._record({"id": 1, "url": None, "payload": b"abc", "size": 3, "digest": hashlib.sha1(b"abc").hexdigest(), "first": None}, "2020")
    warc.parse_record(record)
    with pytest.raises(ValueError, match=message):
        warc.parse_record(record.replace(right, wrong))


def test_no_pages_give_no_records(spark):
    folder = fresh_dir(spark, "archives")
    warc.write(spark.createDataFrame([], "id long, url string, payload string"), folder)
    assert warc.read(spark, folder).collect() == []
