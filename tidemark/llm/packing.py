"""Best-fit packing of tokenized documents into training sequences.

Every document becomes token pieces of at most ``capacity`` tokens. How many
pieces there are of each length is all that the packing needs to know: this
histogram has ``capacity`` entries however large the corpus is. The plan is made
on it: pieces whose lengths sum exactly to the capacity go together, found by
looking up a gap as a single length, then as a sum of two, then of three, and as
often as all of them are available; what remains is placed by best fit, longest
first. Spark then numbers the pieces of each length and joins them to the plan.

Null texts count as empty, an empty document still has its end token, repeated
documents are packed once each, and an empty table gives an empty table.
"""

from __future__ import annotations

import base64
import json
import os
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tidemark.llm.common import record_batch, running_total, staged

#: How byte-level BPE splits a text before merging, as published with the vocabulary.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PIECES = pa.schema({"doc_id": pa.int64(), "piece": pa.int32(), "start": pa.int64(), "length": pa.int64(),
                    "tokens": pa.binary()})


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Tokenize whole texts, add the end token, and cut what is longer than ``capacity``.

    ``vocabulary`` is a rank file of a byte-level BPE tokenizer, read on the
    driver. The tokenizer's JSON file of the same name beside it, if there, gives
    the special tokens, recognised inside texts, and encodes what the faster encoder can't. All pieces of a document but its first have exactly ``capacity``
    tokens. ``tokens`` holds the ids as little-endian unsigned 32-bit numbers;
    ``start`` is the number of the document's ids before the piece.
    """
    with open(vocabulary, "rb") as file:
        lines = docs.sparkSession.sparkContext.broadcast(file.read())
    special, tokenizer, described = {}, os.path.splitext(vocabulary)[0] + ".json", None
    if os.path.exists(tokenizer):
        with open(tokenizer, encoding="utf-8") as file:
            text = file.read()
        special = {token["content"]: token["id"] for token in json.loads(text)["added_tokens"]}
        described = docs.sparkSession.sparkContext.broadcast(text)

    def pieces(batches):
        import tiktoken

        slow = []

        def ids_of(text: str) -> np.ndarray:
            try:
                return encode(text, allowed_special="all")
            except ValueError:  # the pattern gives up on a run of about a million blanks
                if described is None:
                    raise
                from tokenizers import Tokenizer

                slow[:] = slow or [Tokenizer.from_str(described.value)]
                return np.array(slow[0].encode(text, add_special_tokens=False).ids, np.uint32)

        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.value.splitlines())}
        encode = tiktoken.Encoding("bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special).encode_to_numpy
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = np.append(ids_of(text or ""), end_id).astype("<u4")
                cuts = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
                rows += [(doc_id, k, a, b - a, ids[a:b].tobytes()) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            yield record_batch(rows, PIECES)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pieces, from_arrow_schema(PIECES))


def _complement(left: np.ndarray, gap: int) -> tuple[int, ...] | None:
    """Up to three available lengths that sum to ``gap``, larger ones first; None if there are none."""
    if gap == 0 or left[gap]:
        return (gap,) if gap else ()

    def pair(total: int) -> tuple[int, int] | None:
        large = np.arange(total - 1, (total - 1) // 2, -1)
        fits = (left[large] > 0) & (left[total - large] > (large * 2 == total))
        return (int(large[fits.argmax()]), total - int(large[fits.argmax()])) if fits.any() else None

    if gap > 1 and (two := pair(gap)):
        return two
    there = (left[:gap] > 0).astype(np.int64)
    sums = np.convolve(there, there)[:gap] > 0
    for first in np.flatnonzero(there[1:] & sums[:0:-1])[::-1] + 1:
        left[first] -= 1
        rest = pair(gap - int(first))
        left[first] += 1
        if rest:
            return (int(first), *rest)
    return None


def packing_plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Where the pieces of each length go: (length, first, until, sequence, offset).

    Piece number n of a length, with first <= n < until, goes to sequence
    ``sequence + n - first`` at ``offset``.
    """
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    full: list[tuple[tuple[int, ...], int]] = []
    for length in range(capacity, 0, -1):
        while left[length]:
            left[length] -= 1
            rest = _complement(left, capacity - length)
            left[length] += 1
            if rest is None:
                break
            need = Counter((length, *rest))
            times = min(int(left[x]) // k for x, k in need.items())
            for x, k in need.items():
                left[x] -= k * times
            full.append(((length, *rest), times))

    open_by_gap: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)
    for length in range(capacity, 0, -1):
        while left[length]:
            gap = min((g for g, groups in open_by_gap.items() if g >= length and groups), default=None)
            if gap is None:
                each = min(capacity // length, int(left[length]))
                times = int(left[length]) // each
                open_by_gap[capacity - each * length].append(((length,) * each, times))
                left[length] -= each * times
            else:
                lengths, times = open_by_gap[gap].pop()
                used = min(times, int(left[length]))
                if times > used:
                    open_by_gap[gap].append((lengths, times - used))
                open_by_gap[gap - length].append(((*lengths, length), used))
                left[length] -= used

    plan, sequence, numbered = [], 0, Counter()
    for lengths, times in full + [group for groups in open_by_gap.values() for group in groups]:
        offset = 0
        for length in lengths:
            plan.append((length, numbered[length], numbered[length] + times, sequence, offset))
            numbered[length] += times
            offset += length
        sequence += times
    return plan


def pack(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with columns doc_id, piece and length.

    Other columns are kept. The pieces are staged once; only their histogram
    reaches the driver, and only the plan, whose size depends on ``capacity``
    alone, is broadcast.
    """
    pieces = staged(pieces, "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = pieces.sparkSession.createDataFrame(
        packing_plan(counts, capacity), "length long, _first long, _until long, _sequence long, offset long")
    numbered = running_total(pieces, "length", F.xxhash64("doc_id", "piece"), F.lit(1), "_number",
                             ties=["doc_id", "piece"])
    return (numbered.join(F.broadcast(plan), (numbered["length"] == plan["length"])
                          & F.col("_number").between(F.col("_first"), F.col("_until") - 1))
                    .drop(plan["length"])
                    .withColumn("sequence_id", F.col("_sequence") + F.col("_number") - F.col("_first"))
                    .select(*pieces.columns, "sequence_id", "offset"))
