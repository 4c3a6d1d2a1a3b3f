"""Document fingerprints by Order MinHash.

A text is the set of its k-mers of code points, each numbered by how often it
has occurred before. A hash of k-mer and number deals them into ``SLOTS``
slots; in each, the smallest few are selected, put back into text order, and
hashed as a tuple. Two texts agree in a slot when they share its k-mers in the
same order, so likeness, the share of slots that agree, follows edit distance
where plain MinHash sees only which k-mers there are.

Equal texts have equal fingerprints. A text shorter than a k-mer counts as one;
an empty or null text has an empty fingerprint, which is like another empty one
only.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tidemark.llm.common import record_batch, staged

SLOTS, TUPLE, KMER = 64, 2, 6
#: The least rank of each slot, which are the leading 6 of a rank's 40 bits.
SLOT_STARTS = np.arange(SLOTS, dtype=np.uint64) << np.uint64(34)
#: Odd multipliers that spread bits over 64-bit numbers.
SPREAD = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)

EDITED = pa.schema({"doc_id": pa.int64(), "n_chars": pa.int64(), "edited_sha256": pa.string(), "fingerprint": pa.binary(),
                    "edited_fingerprint": pa.binary(), "near_edited": pa.float64(), "near_next": pa.float64(),
                    "part": pa.int32(), "place": pa.int32(), "text": pa.string()})


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * SPREAD[1]
    return (x ^ (x >> np.uint64(32))) * SPREAD[1]


def _ordered(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The leading 40 bits of each hash in order, and where they stood.

    Hash and position in one number sort much faster than by way of an index.
    """
    n = len(hashes)
    if n < 1 << 24:
        both = np.sort((hashes & np.uint64(0xFFFFFFFFFF000000)) | np.arange(n, dtype=np.uint64))
        return both >> np.uint64(24), (both & np.uint64(0xFFFFFF)).astype(np.int64)
    at = np.argsort(hashes >> np.uint64(24), kind="stable")
    return hashes[at] >> np.uint64(24), at


def fingerprint(text: str | None) -> bytes:
    """Two bytes for each slot; zero where no k-mer fell."""
    points = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    if not len(points):
        return bytes(2 * SLOTS)
    n = max(len(points) - KMER + 1, 1)
    kmers = points[:n].copy()
    for k in range(1, min(KMER, len(points))):
        kmers = kmers * SPREAD[0] + points[k:k + n]
    kmers = _mix(kmers)
    kmers, at = _ordered(kmers)
    numbers = np.arange(n)
    fresh = np.ones(n, bool)
    fresh[1:] = kmers[1:] != kmers[:-1]
    numbers -= np.maximum.accumulate(numbers * fresh)
    ranks = _mix(kmers + numbers.astype(np.uint64) * SPREAD[0])

    ranks, low = _ordered(ranks)
    first = np.searchsorted(ranks, SLOT_STARTS)
    sizes = np.diff(first, append=n)
    chosen = low[np.minimum(first[:, None] + np.arange(TUPLE), n - 1)]
    there = np.arange(TUPLE) < sizes[:, None]
    in_text = np.argsort(np.where(there, at[chosen], n), axis=1)
    values = np.where(there, kmers[chosen] + np.uint64(1), np.uint64(0))
    tuples = np.zeros(SLOTS, np.uint64)
    for value in np.take_along_axis(values, in_text, axis=1).T:
        tuples = tuples * SPREAD[0] + value
    return np.where(sizes > 0, (_mix(tuples) >> np.uint64(48)) | np.uint64(1), 0).astype("<u2").tobytes()


def likeness(a: bytes, b: bytes) -> float:
    """Share of slots that agree, of those filled in either fingerprint; 1 for two empty ones."""
    x, y = np.frombuffer(a, "<u2"), np.frombuffer(b, "<u2")
    filled = (x != 0) | (y != 0)
    return float((x == y)[filled].mean()) if filled.any() else 1.0


def edit(text: str, following: str) -> str:
    """The text with its last quarter replaced by as much of the beginning of another."""
    n = len(text) // 4
    return text[:len(text) - n] + following[:n]


def edited_likeness(docs: DataFrame) -> DataFrame:
    """Fingerprint every text, its edited form and the next text by doc_id, and compare them.

    Rows are dealt out by ranges of doc_id (null last, equal ones by text), so
    that the next text is at hand; the last of each range meets the first of the
    next one afterwards, and the last of all meets the first of all.
    """
    order = [F.col("doc_id").asc_nulls_last(), F.xxhash64("text").asc()]

    def compare(doc_id, text, own, following, next_own):
        edited = edit(text, following)
        other = fingerprint(edited)
        sha = hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest()
        return doc_id, len(text), sha, own, other, likeness(own, other), likeness(own, next_own), None, None, None

    def within(batches):
        from pyspark import TaskContext

        part, held = TaskContext.get().partitionId(), None
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                text = text or ""
                own = fingerprint(text)
                if held:
                    rows.append(compare(*held, text, own))
                else:
                    rows.append((doc_id, None, None, None, None, None, None, part, 0, text))
                held = doc_id, text, own
            yield record_batch(rows, EDITED)
        if held:
            yield record_batch([(held[0], *[None] * 6, part, 1, held[1])], EDITED)

    def across(batches):
        for batch in batches:
            yield record_batch([compare(doc_id, text, fingerprint(text), following, fingerprint(following))
                                for doc_id, text, following in zip(*(c.to_pylist() for c in batch.columns))], EDITED)

    schema = from_arrow_schema(EDITED)
    rows = staged(docs.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
                      .mapInArrow(within, schema), "fingerprints")
    ends = rows.where("place is not null")
    turn = Window.orderBy("part", "place")  # over two rows for each range
    first = F.first("text").over(turn.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    met = (ends.withColumn("following", F.coalesce(F.lead("text").over(turn), first)).where("place = 1")
               .select("doc_id", "text", "following"))
    return rows.where("place is null").unionByName(met.mapInArrow(across, schema)).drop("part", "place", "text")
