"""Deduplication of lines by a segment-partition edit join.

Two lines are alike if at most ``edits`` insertions, deletions or replacements of
a character apart. A line is split into edits + 1 segments. A line within the
distance has at least one of them unchanged, at a place that the two lengths and
the segment's number narrow down to a few. So every line is listed under these
substrings, with length and segment number, and lines that share a list are
compared by bit-parallel edit distance within the band that the threshold allows.

Lines are taken in the order of the first document that has them, by doc_id (null
last). A line stands for all later ones that are like it, unless an earlier one
already stands for it. Only the first document with a line keeps it and the lines
that it stands for, and where one document repeats a line, the first stays. So every line that
goes is within the distance of one that stays. A line is taken without the blanks
around it; lines of fewer than ``least`` characters always stay. Rows with the
same doc_id count as one document. Null and empty texts stay as they are.
"""

from __future__ import annotations

from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import LongType, StructField, StructType

from tidemark.llm.common import record_batch, staged

LINKS = pa.schema({"a": pa.int64(), "b": pa.int64()})
#: Rows of two numbers that may be broadcast, about 30 MB in memory.
SMALL = 1_000_000


def within(a: str, b: str, most: int) -> bool:
    """Whether ``a`` and ``b`` are at most ``most`` edits apart.

    Column by column of the edit table, one number holds the band around the
    diagonal: bit k of ``reached[e]`` is set if e edits lead to that diagonal.
    """
    if abs(len(a) - len(b)) > most:
        return False
    # Ends that agree don't matter.
    start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    a, b = a[start:], b[start:]
    end = next((i for i, (x, y) in enumerate(zip(reversed(a), reversed(b))) if x != y), min(len(a), len(b)))
    a, b = a[:len(a) - end], b[:len(b) - end]
    if not a or not b:
        return max(len(a), len(b)) <= most
    where: dict[str, int] = {}
    for i, x in enumerate(a):
        where[x] = where.get(x, 0) | 1 << (i + 1)
    # Bit i of states[e]: the first i characters of a turn into what has been read of b by e edits.
    states = [(1 << (e + 1)) - 1 for e in range(most + 1)]
    for j, y in enumerate(b, 1):
        low = max(0, j - most)
        band = ((1 << (2 * most + 1)) - 1) << low
        before, match = 0, where.get(y, 0)
        for e, old in enumerate(states):
            new = (old << 1) & match
            if e:
                new |= before | before << 1 | states[e - 1] << 1
            before, states[e] = old, new & band
        if not any(states):
            return False
    return bool(states[most] >> len(a) & 1)


def lines(docs: DataFrame, least: int) -> DataFrame:
    """(doc_id, line, words): every long enough line of every document; ``line`` is a hash."""
    split = docs.select("doc_id", F.explode(F.split("text", "\n")).alias("words")).withColumn("words", F.trim("words"))
    return split.where(F.length("words") >= least).select("doc_id", F.xxhash64("words").alias("line"), "words")


def segment_keys(words: Column, edits: int) -> Column:
    """The lists in which a line stands: its own segments, and substrings that may be another line's."""
    length, parts, keys = F.length(words), edits + 1, []
    for shorter in range(edits + 1):
        other = length - shorter  # the length of the line whose segment it would be
        for i in range(1, parts + 1):
            size = F.floor((other + i - 1) / parts).cast("int")  # later segments take the remainder
            start = sum((F.floor((other + k - 1) / parts).cast("int") for k in range(1, i)), F.lit(1))
            for move in range(max(1 - i, shorter - parts + i), min(i - 1, shorter + parts - i) + 1):
                keys.append(F.xxhash64(other, F.lit(i), F.substring(words, start + move, size)))
    return F.array(*keys)


def alike(found: DataFrame, edits: int, block: int = 64) -> DataFrame:
    """(a, b): links from lines to later ones at most ``edits`` apart; every line that is like an earlier one has a link from one."""
    listed = found.select("line", F.explode(segment_keys(F.col("words"), edits)).alias("list"))
    shared = staged(listed.groupBy("list").agg(F.min("line").alias("low"), F.max("line").alias("high"))
                          .where("low != high").select("list"), "lists")
    small = lambda df: F.broadcast(df) if df.count() <= SMALL else df
    members = staged(listed.join(small(shared), "list").distinct(), "members")
    texts = found.join(small(members.select("line").distinct()), "line").groupBy("line").agg(
        F.first("words").alias("words"), F.min("doc_id").alias("first"))
    # Long lists are cut into blocks, and each pair of blocks is compared on its own.
    blocks = members.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("line"), F.col("blocks")).cast("int")
    units = (members.join(blocks, "list").withColumn("own", own)
                    .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
                    .select(F.xxhash64("list", F.least("own", "other"), F.greatest("own", "other")).alias("unit"), "line"))

    def compare(batches):
        rows = ((unit, line, words) for batch in batches for unit, line, words in zip(*(c.to_pylist() for c in batch.columns)))
        links = set()
        for _, group in groupby(rows, key=lambda row: row[0]):
            waiting = [row[1:] for row in group]
            while waiting:
                line, words = waiting[0]
                near = {other[0] for other in waiting[1:] if within(words, other[1], edits)}
                links |= {(line, other) for other in near}
                waiting = [other for other in waiting[1:] if other[0] not in near]
            if len(links) > 10_000:
                yield record_batch(list(links), LINKS)
                links.clear()
        yield record_batch(list(links), LINKS)

    in_order = F.col("first").asc_nulls_last()
    return (units.join(texts, "line").repartition("unit").sortWithinPartitions("unit", in_order, "line").select("unit", "line", "words")
                 .mapInArrow(compare, from_arrow_schema(LINKS)))


def stand_ins(found: DataFrame, edits: int) -> DataFrame:
    """(_line, _class): every line that an earlier one stands for, and that one.

    A line without a link from an earlier one is settled: it stays, and those it
    links to go. Where others are left, all lines that stay so far are compared again.
    """
    settled, links = None, staged(alike(found, edits), "links")
    while True:
        first = links.select("a").distinct().join(links.select(F.col("b").alias("a")), "a", "left_anti")
        gone = staged(links.join(first, "a").groupBy(F.col("b").alias("_line")).agg(F.min("a").alias("_class")), "gone")
        settled = gone if settled is None else settled.unionByName(gone)
        open_lines = links.select(F.col("b").alias("_line")).distinct().join(gone, "_line", "left_anti")
        if open_lines.isEmpty():
            return settled
        linked = links.select(F.explode(F.array("a", "b")).alias("line")).distinct().join(gone, F.col("line") == F.col("_line"), "left_anti")
        found = staged(found.join(linked, "line", "left_semi"), "open-lines")
        links = staged(alike(found, edits), "links")


def repeated_lines(docs: DataFrame, edits: int = 2, least: int = 20) -> DataFrame:
    """(doc_id, lines): for each document, the lines that an earlier one has, as hashes."""
    found = lines(docs, least)
    classes = stand_ins(found, edits)
    held = found.select("doc_id", "line").distinct().join(classes, F.col("line") == F.col("_line"), "left")
    held = staged(held.select("doc_id", "line", F.coalesce("_class", "line").alias("class")), "held")
    owners = (held.groupBy("class").agg(F.min("doc_id").alias("owner"), F.count(F.lit(1)).alias("times")).where("times > 1"))
    return (held.join(owners, "class").where(~F.col("doc_id").eqNullSafe(F.col("owner")))
                .groupBy("doc_id").agg(F.collect_set("line").alias("lines")))


def deduplicate(docs: DataFrame, edits: int = 2, least: int = 20) -> DataFrame:
    """The documents without repeated lines, and ``_removed``, how many of its lines each has lost."""
    repeated = repeated_lines(docs.select("doc_id", "text"), edits, least).toDF("_doc", "_lines")
    joined = docs.join(repeated, F.col("doc_id").eqNullSafe(F.col("_doc")), "left").select(*docs.columns, "_lines")
    names, text, width = docs.columns, docs.columns.index("text"), len(docs.columns)

    def cut(batches):
        import xxhash

        for batch in batches:
            texts, removed = [], []
            for whole, gone in zip(batch.column(text).to_pylist(), batch.column(width).to_pylist()):
                seen, kept, split = {x % (1 << 64) for x in gone or ()}, [], (whole or "").split("\n")
                for line in split:
                    words = line.strip(" ")
                    if len(words) >= least:
                        key = xxhash.xxh64_intdigest(words.encode("utf-8", "surrogatepass"), 42)
                        if key in seen:
                            continue
                        seen.add(key)
                    kept.append(line)
                texts.append(whole if len(kept) == len(split) else "\n".join(kept))
                removed.append(len(split) - len(kept))
            columns = [pa.array(texts, batch.schema.field(k).type) if k == text else batch.column(k) for k in range(width)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(removed, pa.int64())], [*names, "_removed"])

    return joined.mapInArrow(cut, StructType([*docs.schema, StructField("_removed", LongType())]))
