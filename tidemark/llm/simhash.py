"""SimHash near-duplicates through an index of byte positions.

A 64-bit fingerprint has eight bytes. Two fingerprints that differ in at most d
bits agree in at least 8 - d byte positions. The index lists every fingerprint
under a few sets of 7 - d positions and the bytes there, chosen so that any
8 - d positions hold one of the sets. Pairs that meet are tallied (how many
positions agree), kept if they reach the guaranteed minimum, and verified by
the bits that differ.

Equal fingerprints are one entry. An entry list that has grown long is cut into
blocks, and each pair of blocks is compared on its own, so no task holds more
than two blocks of it. Within a list, links that only repeat a connection
already found are not returned: what counts is which documents hang together.

A null or wordless text has fingerprint zero and links like any other.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import LongType, StructField, StructType

from tidemark.llm.common import record_batch, staged
from tidemark.operators.graph import connected_components

LINKS = pa.schema({"a": pa.int64(), "b": pa.int64()})


def fingerprint(text: bytes | None, shingle: int = 4) -> int:
    """The SimHash of a text's word shingles (ASCII letters in lower case, repeats included)."""
    import xxhash

    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    last = ends[min(shingle, len(words)) - 1:].tolist()
    first = [0, *(ends[:len(last) - 1] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], 42) for a, b in zip(first, last)), np.uint64, len(last))
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[at:at + (1 << 16)].astype(">u8").view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """Add ``fingerprint`` (a signed 64-bit number) and drop ``text``."""
    rest = [c for c in docs.columns if c != "text"]
    schema = StructType([*docs.select(*rest).schema, StructField("fingerprint", LongType())])

    def add(batches):
        for batch in batches:
            texts = batch.column(len(rest)).cast(pa.binary())
            prints = np.fromiter((fingerprint(x.as_py(), shingle) for x in texts), np.uint64, len(texts))
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(rest)], pa.array(prints.view(np.int64))],
                                             [*rest, "fingerprint"])

    return docs.select(*rest, "text").mapInArrow(add, schema)


def connect(prints: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that connect whatever hangs together in a list of fingerprints.

    Each step compares one reached fingerprint with all that are not reached yet.
    """
    links, waiting = [], prints
    while len(waiting) > 1:
        reached, waiting = [waiting[0]], waiting[1:]
        while reached and len(waiting):
            at = reached.pop()
            shared = np.bitwise_count(at ^ waiting) <= distance
            links += [(int(at), int(x)) for x in waiting[shared]]
            reached += list(waiting[shared])
            waiting = waiting[~shared]
    return links


def position_sets(least: int) -> list[tuple[int, ...]]:
    """Sets of byte positions, one smaller than ``least``, such that any ``least`` of the eight positions hold one of them."""
    missing, sets = [set(x) for x in combinations(range(8), least)], []
    while missing:
        sets.append(max(combinations(range(8), max(least - 1, 1)), key=lambda s: sum(x.issuperset(s) for x in missing)))
        missing = [x for x in missing if not x.issuperset(sets[-1])]
    return sets


def near_fingerprints(prints: DataFrame, distance: int = 4, block: int = 2048) -> DataFrame:
    """(a, b): links between distinct fingerprints at most ``distance`` bits apart.

    ``prints`` holds each fingerprint once. Every pair within the distance is
    connected by the links, directly or through others.
    """
    least = 8 - distance
    byte = [0xFF << (8 * k) for k in range(8)]
    masks = [sum(byte[k] for k in chosen) for chosen in position_sets(least)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    lists = [F.xxhash64(F.lit(k), F.col("fingerprint").bitwiseAND(F.lit(m))) for k, m in enumerate(signed)]
    members = F.count(F.lit(1)).over(Window.partitionBy("list"))
    index = prints.select("fingerprint", F.explode(F.array(*lists)).alias("list")).withColumn("members", members).where("members > 1")
    blocks = F.ceil(F.col("members") / block).cast("int")
    own, other = F.pmod(F.xxhash64("fingerprint"), blocks).cast("int"), F.col("other")
    units = (index.select("list", "fingerprint", own.alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
                  .select(F.xxhash64("list", F.least("own", other), F.greatest("own", other)).alias("unit"), "fingerprint"))

    def compare(batches):
        held = np.empty((0, 2), np.int64)

        def links(rows):
            starts = np.flatnonzero(np.r_[True, rows[1:, 0] != rows[:-1, 0]])
            sizes = np.diff(np.r_[starts, len(rows)])
            found = []
            for lag in range(1, 8):  # short lists, all at once
                small = np.repeat(sizes <= 8, sizes)[:-lag] & (rows[lag:, 0] == rows[:-lag, 0])
                a, b = rows[:-lag, 1][small], rows[lag:, 1][small]
                alike = (a ^ b).view(np.uint8).reshape(-1, 8) == 0
                near = (alike.sum(1) >= least) & (np.bitwise_count(a.view(np.uint64) ^ b.view(np.uint64)) <= distance)
                found += zip(a[near].tolist(), b[near].tolist())
            for at, size in zip(starts[sizes > 8], sizes[sizes > 8]):
                pairs = connect(rows[at:at + size, 1].copy().view(np.uint64), distance)
                found += np.array(pairs, np.uint64).reshape(-1, 2).view(np.int64).tolist()
            return record_batch(list({(min(a, b), max(a, b)) for a, b in found}), LINKS)

        for batch in batches:
            rows = np.column_stack([batch.column(0).to_numpy(), batch.column(1).to_numpy()])
            rows = np.concatenate([held, rows])
            if len(rows):
                last = int(np.searchsorted(rows[:, 0], rows[-1, 0]))
                held = rows[last:]
                if last:
                    yield links(rows[:last])
        if len(held):
            yield links(held)

    return (units.repartition("unit").sortWithinPartitions("unit", "fingerprint")
                 .mapInArrow(compare, from_arrow_schema(LINKS)).distinct())


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """Add ``fingerprint`` and ``component`` (a number shared by documents that hang together).

    The columns of ``docs`` are kept but for ``text``. The result is staged.
    """
    marked = staged(fingerprints(docs, shingle), "fingerprints")
    links = staged(near_fingerprints(marked.select("fingerprint").distinct(), distance), "links")
    groups = staged(connected_components(links, "a", "b", "_print", "_group"), "groups")
    return (marked.join(groups, F.col("fingerprint") == F.col("_print"), "left")
                  .withColumn("component", F.coalesce("_group", "fingerprint")).drop("_print", "_group"))


def component_ids(marked: DataFrame) -> DataFrame:
    """Add ``component_id``: the smallest doc_id of the document's component."""
    least = marked.groupBy(F.col("component").alias("_component")).agg(F.min("doc_id").alias("component_id"))
    return marked.join(least, F.col("component") == F.col("_component")).drop("_component")


def first_of_each(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """Of each group of near-duplicates, the document with the smallest doc_id (null last), unchanged.

    A document is told by doc_id and text; of rows that agree in both, one stays.
    """
    row = F.xxhash64("doc_id", "text")
    marked = near_duplicates(docs.select("doc_id", row.alias("_row"), "text"), shingle, distance)
    kept = (marked.groupBy("component")
                  .agg(F.min(F.struct(F.col("doc_id").isNull(), F.col("doc_id"), F.col("_row"))).getField("_row").alias("_row"))
                  .select("_row"))
    return unique_rows(docs.withColumn("_row", row).join(staged(kept, "kept"), "_row")).select(*docs.columns)


def unique_rows(docs: DataFrame) -> DataFrame:
    """Of rows that agree in ``_row``, any one."""
    return docs.withColumn("_copy", F.row_number().over(Window.partitionBy("_row").orderBy("_row"))).where("_copy = 1")
