"""Web archives: pages written as WARC records in Zstandard files, and such files read back.

An archive is one file of Zstandard frames. Each record is a frame of its own,
so it can be decoded alone. The first frame of the file is a skippable one that
holds the dictionary with which all others were packed: pages of a site share
most of their markup, and a small frame has no earlier text to refer to.

Spark's text writer writes the archives, so they may lie in any store that Spark
reaches, and tasks that are lost leave no half-written file. The separator that
it puts between lines is an empty skippable frame, which readers pass over.

A page whose payload another one has becomes a revisit: it names the response
with the smallest id instead of holding the payload again.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import record_batch, staged
from tidemark.operators.joins import sized

#: A skippable frame starts with its magic number and its length; this number marks a dictionary.
DICTIONARY_MAGIC = 0x184D2A5D
#: An empty skippable frame, all of it ASCII.
SEPARATOR = struct.pack("<II", 0x184D2A50, 0).decode()
#: A Zstandard frame, and so a dictionary that is itself packed, starts with these bytes.
FRAME_START = b"\x28\xb5\x2f\xfd"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_RECORDS = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("url", pa.string()),
                      ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("refers_to", pa.string()),
                      ("payload", pa.binary())])


def _record(page: dict, date: str) -> bytes:
    """One WARC record; a revisit has the HTTP header of its page but no payload."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['size']}\r\n\r\n"
    block = head.encode() + (page["payload"] or b"")
    fields = {
        "WARC-Type": "response" if page["first"] is None else "revisit",
        "WARC-Record-ID": f"<urn:record:{page['id']}>",
        "WARC-Date": date,
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(page["digest"])).decode(),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if page["url"] is not None:  # a blank or line break would end the field
        fields["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f%]", lambda c: f"%{ord(c[0]):02X}", page["url"])
    if page["first"] is not None:
        fields |= {"WARC-Refers-To": f"<urn:record:{page['first']}>", "WARC-Profile": SAME_PAYLOAD}
    header = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return header.encode() + block + b"\r\n\r\n"


def train_dictionary(records: list[bytes], size: int = 32_768) -> zstandard.ZstdCompressionDict | None:
    """A dictionary of what the records share; none if there are too few to tell."""
    try:
        return zstandard.train_dictionary(size, records, k=256, d=8)
    except zstandard.ZstdError:
        return None


def _archive(date: str, sample_bytes: int):
    """One archive for each task: the frames of all its pages, the dictionary's first.

    The dictionary is learnt from the first ``sample_bytes`` of records.
    """
    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = None
        waiting, held = [], 0

        def flush(records: list[bytes]) -> pa.RecordBatch:
            nonlocal pack
            out = []
            if pack is None:
                learnt = train_dictionary(records)
                pack = zstandard.ZstdCompressor(dict_data=learnt, write_checksum=True)
                if learnt:
                    data = zstandard.ZstdCompressor().compress(learnt.as_bytes())
                    out.append(struct.pack("<II", DICTIONARY_MAGIC, len(data)) + data)
            return pa.RecordBatch.from_pydict({"frame": pa.array(out + [pack.compress(r) for r in records], pa.binary())})

        for batch in batches:
            for start in range(0, batch.num_rows, 64):
                for page in batch.slice(start, 64).to_pylist():
                    waiting.append(_record(page, date))
                    held += len(waiting[-1])
                    if held >= sample_bytes:
                        yield flush(waiting)
                        waiting, held = [], 0
        if waiting:
            yield flush(waiting)
    return frames


def write(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", min_bytes: int = 0,
          archive_bytes: int = 32 << 20, sample_bytes: int = 2 << 20) -> None:
    """Write (id, url, payload) as WARC records into new archives under ``folder``.

    Each archive holds about ``archive_bytes`` of payloads, never less than a
    page. Of pages with equal payloads of at least ``min_bytes``, the one with
    the smallest id is the response and the others revisit it; a page that
    occurs twice with the same id is a response both times. A null payload is
    an empty one; a null url is left out. ``date`` is the time of all records.
    No pages give no archive; other columns are ignored.
    """
    payload = F.coalesce(F.col("payload").cast("binary"), F.lit(b""))
    rows = pages.select("id", "url", payload.alias("payload")).withColumns(
        {"digest": F.sha1("payload"), "size": F.octet_length("payload").cast("long")})
    known = staged(rows.select("id", "digest", "size"), "payloads")
    repeated = (known.where(F.col("size") >= min_bytes).groupBy("digest")
                     .agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("_n")).where("_n > 1").drop("_n"))
    total = known.agg(F.sum("size")).first()[0] or 0
    linked = rows.join(sized(repeated), "digest", "left").withColumn("first", F.expr("CASE WHEN first <> id THEN first END"))
    (linked.withColumn("payload", F.when(F.col("first").isNull(), F.col("payload")))
           .repartition(1 + total // archive_bytes, "id")
           .mapInArrow(_archive(date, sample_bytes), "frame binary")
           .select(F.col("frame").cast("string"))
           .write.option("lineSep", SEPARATOR).option("maxRecordsPerFile", 0).option("compression", "none").text(folder))


def read_dictionary(source: io.BufferedIOBase) -> zstandard.ZstdCompressionDict | None:
    """The dictionary in the first frame of an archive; the source is left at the frame after it."""
    head = source.read(8)
    if len(head) < 8 or struct.unpack("<I", head[:4])[0] != DICTIONARY_MAGIC:
        source.seek(0)
        return None
    data = source.read(size := struct.unpack("<I", head[4:])[0])
    if len(data) < size:
        raise ValueError("the dictionary is cut off")
    if data.startswith(FRAME_START):
        data = zstandard.ZstdDecompressor().decompressobj().decompress(data)
    return zstandard.ZstdCompressionDict(data)


def read_frames(source: io.BufferedIOBase, step: int = 16_384) -> Iterator[bytes]:
    """What each frame of an archive holds; skippable frames hold nothing and are passed over."""
    unpack = zstandard.ZstdDecompressor(dict_data=read_dictionary(source))
    rest = source.read(step)
    while rest:
        frame, parts = unpack.decompressobj(), []
        while not frame.eof:
            if not rest:
                raise ValueError("the last record is cut off")
            parts.append(frame.decompress(rest))
            rest = frame.unused_data if frame.eof else source.read(step)
        rest = rest or source.read(step)
        if record := b"".join(parts):
            yield record


def parse_record(record: bytes) -> tuple:
    """The fields and payload of a record, once its header, lengths and digest are found right."""
    header, found, body = record.partition(b"\r\n\r\n")
    version, *lines = header.decode().split("\r\n")
    if not found or not re.fullmatch(r"WARC/1\.[01]", version):
        raise ValueError(f"not a WARC record: {record[:40]!r}")
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    missing = {"warc-type", "warc-record-id", "warc-date", "content-length"} - fields.keys()
    if missing:
        raise ValueError(f"a record lacks {', '.join(sorted(missing))}")
    name, length = fields["warc-record-id"], int(fields["content-length"])
    if len(body) != length + 4 or not body.endswith(b"\r\n\r\n"):
        raise ValueError(f"{name} says {length} bytes but has {len(body) - 4}")
    block, digest, kind = body[:-4], fields.get("warc-payload-digest"), fields["warc-type"]
    size, payload = length, block
    if fields.get("content-type", "").startswith("application/http"):
        head, _, payload = block.partition(b"\r\n\r\n")
        told = re.search(rb"(?im)^content-length:[ \t]*(\d+)", head)
        size = int(told[1]) if told else len(payload)
        if kind == "response" and size != len(payload):
            raise ValueError(f"the payload of {name} has {len(payload)} bytes instead of {size}")
    if digest and kind != "revisit" and digest.startswith("sha1:"):
        if digest[5:] != base64.b32encode(hashlib.sha1(payload).digest()).decode():
            raise ValueError(f"the payload of {name} is not the one that its digest tells")
    plain = lambda uri: uri and uri.strip("<>")
    return (plain(name), kind, fields.get("warc-target-uri"), size, digest and digest.partition(":")[2],
            plain(fields.get("warc-refers-to")), None if kind == "revisit" else payload)


def read(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """All records of the archives in a folder: record_id, record_type, url, payload_bytes, payload_digest, refers_to, payload.

    ``payload_bytes`` and ``payload_digest`` describe the full payload, also of a
    revisit, which holds none itself. Without ``payloads`` these are checked but
    not returned. A record that is cut off or contradicts its header fails the
    job. Each task holds one archive at a time.
    """
    def records(files: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in files:
            for path, content in zip(batch.column("path"), batch.column("content")):
                rows, held = [], 0
                try:
                    for record in read_frames(pa.BufferReader(content.as_buffer())):
                        *fields, payload = parse_record(record)
                        rows.append((*fields, payload if payloads else None))
                        held += 200 + len(rows[-1][-1] or b"")
                        if held > 4 << 20:
                            yield record_batch(rows, _RECORDS)
                            rows, held = [], 0
                except (ValueError, zstandard.ZstdError) as error:
                    raise ValueError(f"{path}: {error}") from error
                yield record_batch(rows, _RECORDS)

    return (spark.read.format("binaryFile").load(folder).select("path", "content")
                 .mapInArrow(records, "record_id string, record_type string, url string, payload_bytes long,"
                                      " payload_digest string, refers_to string, payload binary"))
