"""Language-model scores by prediction by partial matching over bytes.

The model is a trie of byte contexts up to ``ORDER`` long with the symbols seen
after each. A symbol is looked for after the longest context; where it has not
been seen there, an escape is paid, in proportion to how many different symbols
the context has had, and a shorter context is asked, without the symbols already
ruled out. Below the empty context all bytes left are equally likely. A text's
score is the sum over its bytes and its end.

Counts cover all training documents and all their contexts. Up to ``NODES``
different sequences, the whole trie is sent to all tasks. Beyond that, it is cut
into parts by the last bytes of the context, each with all that its scores depend
on. The scores of the most frequent sequences are then sent to all tasks, and
those of others are joined. Beside it, a word table gives a smoothed unigram score as a
base line. The most frequent words are sent to all tasks, as many as ``words``;
the others are joined.

ASCII letters are taken in lower case. A null text is empty: it has its end only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from tidemark.llm.common import SharedArrays, staged

ORDER = 5
NODES = 1 << 21
#: Sequences of up to so many bytes are few in any corpus; longer ones are dealt by as many last bytes of their context.
SHORT = 3
#: Stands before and after every text; no UTF-8 text has this byte.
EDGE = b"\xff"
#: Bytes looked at together: with more, fewer grams are looked up, but sorting them takes longer.
CHUNK = 1 << 18
#: Grams gathered before they are counted.
GATHERED = 1 << 21

COUNTS = pa.schema({"kind": pa.int32(), "key": pa.int64(), "count": pa.int64()})
VALUES = pa.schema({"key": pa.int64(), "value": pa.float64()})


def segments(texts: list[bytes]) -> Iterator[tuple[list[int], np.ndarray, np.ndarray]]:
    """Cut texts into chunks: (numbers of the texts, where each begins, gram at every position).

    A gram is a byte with the ``ORDER`` before it, as one number.
    """
    numbers, parts, size = [], [], 0

    def chunk():
        whole = np.frombuffer(b"".join(parts), np.uint8).astype(np.uint64)
        grams = np.zeros(max(len(whole) - ORDER, 0), np.uint64)
        for k in range(ORDER + 1):
            grams = (grams << np.uint64(8)) | whole[k:len(whole) - ORDER + k]
        lengths = np.array([len(p) for p in parts])
        inside = np.ones(len(whole), bool)
        ends = np.cumsum(lengths)
        for k in range(ORDER):
            inside[ends - lengths + k] = False
        return list(numbers), np.r_[0, np.cumsum(lengths - ORDER)[:-1]], grams[inside[ORDER:]]

    for number, text in enumerate(texts):
        marked = EDGE * ORDER + text + EDGE
        for at in range(0, len(marked) - ORDER, CHUNK):
            numbers.append(number)
            parts.append(marked[at:at + CHUNK + ORDER])
            size += len(parts[-1])
            if size >= CHUNK:
                yield chunk()
                numbers, parts, size = [], [], 0
    if parts:
        yield chunk()


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """All words of some texts: for each the number of its text and of its spelling, and the different spellings."""
    parts = pc.ascii_split_whitespace(texts)
    words, doc = pc.list_flatten(parts), pc.list_parent_indices(parts)
    there = pc.greater(pc.binary_length(words), 0)  # a text may begin or end with white space
    coded = words.filter(there).dictionary_encode()
    return doc.filter(there).to_numpy(), coded.indices.to_numpy().astype(np.int64), coded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist()


def lowered(texts: pa.Array) -> pa.Array:
    return pc.ascii_lower(pc.fill_null(texts, ""))


def word_keys(words) -> np.ndarray:
    import xxhash

    return np.fromiter((xxhash.xxh64_intdigest(w) for w in words), np.uint64, len(words)).view(np.int64)


def _merged(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    key, count = np.concatenate(keys), np.concatenate(counts)
    order = np.argsort(key, kind="stable")
    starts = np.flatnonzero(np.r_[True, key[order][1:] != key[order][:-1]])
    return key[order][starts], np.add.reduceat(count[order], starts)


def counted(docs: DataFrame) -> DataFrame:
    """(kind, key, count): the words (kind 0) and grams (1) of all texts, and how many texts there are (2)."""

    def count(batches):
        held, gathered = {0: ([], []), 1: ([], [])}, []

        def sort_grams():
            grams = np.sort(np.concatenate(gathered))
            gathered.clear()
            starts = np.flatnonzero(np.r_[True, grams[1:] != grams[:-1]])
            held[1][0].append(grams[starts])
            held[1][1].append(np.diff(starts, append=len(grams)))

        def rows(kind):
            key, n = _merged(*held[kind])
            held[kind] = ([], [])
            return pa.RecordBatch.from_arrays([pa.array(np.full(len(key), kind), pa.int32()), pa.array(key), pa.array(n)], schema=COUNTS)

        for batch in batches:
            lower = lowered(batch.column(0))
            texts = lower.cast(pa.binary()).to_pylist()
            _, each, words = split_words(lower)
            if words:
                held[0][0].append(word_keys(words))
                held[0][1].append(np.bincount(each))
            for _, _, grams in segments(texts):
                gathered.append(grams.view(np.int64))
                if sum(map(len, gathered)) >= GATHERED:
                    sort_grams()
            yield pa.RecordBatch.from_arrays([pa.array([2], pa.int32()), pa.array([0]), pa.array([len(texts)])], schema=COUNTS)
            for kind in held:
                if sum(map(len, held[kind][0])) > 1 << 22:
                    yield rows(kind)
        if gathered:
            sort_grams()
        for kind in held:
            if held[kind][0]:
                yield rows(kind)

    parts = docs.select("text").mapInArrow(count, from_arrow_schema(COUNTS))
    return parts.groupBy("kind", "key").agg(F.sum("count").alias("count"))


class Trie:
    """Grams of each length with their counts, and for each context what its symbols add up to."""

    @classmethod
    def of_arrays(cls, arrays: list[np.ndarray]) -> Trie:
        """The trie that :meth:`arrays` came from."""
        trie, (trie.likely, *rest) = cls([]), arrays
        pairs = list(zip(rest[::2], rest[1::2]))
        trie.grams, trie.contexts = pairs[:len(pairs) // 2], pairs[len(pairs) // 2:]
        return trie

    def arrays(self) -> list[np.ndarray]:
        return [self.likely, *(array for pair in (*self.grams, *self.contexts) for array in pair)]

    def __init__(self, grams: list[tuple[np.ndarray, np.ndarray]]):
        """``grams``: sorted keys and counts, for one byte, two bytes, and so on."""
        self.grams, self.contexts, self.likely = grams, [], np.zeros(0)
        for length, (key, count) in enumerate(grams, 1):
            starts = np.flatnonzero(np.r_[True, key[1:] >> 8 != key[:-1] >> 8]) if len(key) else np.zeros(0, int)
            add = lambda x: np.add.reduceat(x, starts) if len(key) else x
            shorter = self._find(*grams[length - 2], key & ((1 << 8 * (length - 1)) - 1))[1] if length > 1 else count * 0
            self.contexts.append((key[starts] >> 8, np.stack([add(count), add(np.ones_like(count)), add(shorter)])))
            if length == len(grams):  # nothing is ruled out in the longest contexts, so what was seen there has one score
                total = np.repeat(self.contexts[-1][1][0], np.diff(starts, append=len(key)))
                self.likely = np.log10((2 * count - 1) / (2 * total))

    @staticmethod
    def _find(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether each wanted key is there, and its values (0 if not)."""
        if not len(keys):
            return np.zeros(len(wanted), bool), np.zeros((*values.shape[:-1], len(wanted)), values.dtype)
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        there = keys[at] == wanted
        return there, values[..., at] * there

    def log10(self, grams: np.ndarray) -> np.ndarray:
        """The probability of each gram's last byte after the others."""
        seen, out = self._find(self.grams[-1][0], self.likely, grams)
        left = np.flatnonzero(~seen)
        ruled_out = np.zeros((2, len(left)), np.int64)  # for those left: occurrences in this context, and symbols
        for order in range(len(self.grams) - 1, -1, -1):
            gram = grams[left] & ((1 << 8 * (order + 1)) - 1)
            found, n = self._find(*self.grams[order], gram)
            known, (total, symbols, shorter) = self._find(*self.contexts[order], gram >> 8)
            fresh = symbols - ruled_out[1]
            whole = 2 * (total - ruled_out[0])  # a symbol's first half occurrence goes to the escape
            pays = known & (fresh > 0)
            out[left[pays]] += np.log10(np.where(found, 2 * n - 1, fresh)[pays] / whole[pays])
            ruled_out = np.where(known, [shorter, symbols], 0)[:, ~found]
            left = left[~found]
        out[left] -= np.log10(256 - ruled_out[1])
        return out


def _least_count(table: DataFrame, most: int) -> int:
    """The least power of two so that at most ``most`` rows have this count or a higher one."""
    steps = table.groupBy(F.floor(F.log2("count")).cast("int").alias("step")).count().orderBy(F.desc("step")).collect()
    taken = np.cumsum([s["count"] for s in steps])
    kept = int((taken <= most).sum())
    return 1 if kept == len(steps) else 1 << (steps[kept]["step"] + 1)


def fit(docs: DataFrame) -> tuple[Trie, DataFrame, dict[str, int]]:
    """The trie, the table of all counts, and the totals of a training corpus.

    With more than ``NODES`` different grams, the trie has short ones only.
    """
    counts = staged(counted(docs), "counts")
    totals = {r["kind"]: r for r in counts.groupBy("kind").agg(F.sum("count").alias("n"), F.count(F.lit(1)).alias("distinct")).collect()}
    n = {kind: totals[kind]["n"] if kind in totals else 0 for kind in range(3)}
    grams = counts.where("kind = 1")
    whole = 1 not in totals or totals[1]["distinct"] <= NODES
    lengths = []
    for length in range(1, (ORDER + 1 if whole else SHORT) + 1):
        cut = F.col("key").bitwiseAND(F.lit((1 << 8 * length) - 1))
        found = grams.groupBy(cut.alias("key")).agg(F.sum("count").alias("count")).toArrow().sort_by("key")
        lengths.append((found.column("key").to_numpy(), found.column("count").to_numpy()))
    distinct = totals[0]["distinct"] if 0 in totals else 0
    return Trie(lengths), counts, {"texts": n[2], "tokens": n[0] + n[2], "distinct": distinct + (n[2] > 0)}


def gram_values(grams: DataFrame, wanted: DataFrame, short: Broadcast, parts: int) -> DataFrame:
    """(key, value): what ``Trie.log10`` of all ``grams`` (key, count) gives for the different keys ``wanted``.

    Grams whose contexts end alike are in one of ``parts`` parts; ``short`` has the trie of short grams.
    """

    def ask(table):
        key, count = table.column("key").to_numpy(), table.column("count").to_numpy()
        asked, known = key[count == 0], count > 0
        if not len(asked):
            return VALUES.empty_table()
        longer = [_merged([key[known] & ((1 << 8 * length) - 1)], [count[known]]) if known.any() else (key[:0], count[:0])
                  for length in range(SHORT + 1, ORDER + 2)]
        return pa.table([asked, Trie([*short.value.grams, *longer]).log10(asked)], schema=VALUES)

    ending = F.shiftright("key", 8).bitwiseAND(F.lit((1 << 8 * SHORT) - 1))
    rows = grams.select("key", "count").union(wanted.select("key", F.lit(0).cast("long")))
    return (rows.withColumn("_part", F.pmod(F.xxhash64(ending), F.lit(parts))).groupBy("_part")
                .applyInArrow(ask, from_arrow_schema(VALUES)))


def score(docs: DataFrame, model: tuple[Trie, DataFrame, dict[str, int]], words: int = 1 << 21) -> DataFrame:
    """Add n_tokens, n_known, train_tokens, base_score and score; ``text`` goes, other columns stay."""
    trie, counts, totals = model
    table, grams = (counts.where(F.col("kind") == kind).select("key", "count") for kind in (0, 1))
    least = _least_count(table, words)
    all_sent = least == 1
    frequent = table.where(F.col("count") >= least).toArrow().sort_by("key")
    context = docs.sparkSession.sparkContext
    whole, valued = len(trie.grams) == ORDER + 1, []
    if not whole:
        short, parts = context.broadcast(trie), 1 + 4 * grams.count() // NODES
        often = gram_values(grams, grams.where(F.col("count") >= _least_count(grams, NODES)), short, parts).toArrow().sort_by("key")
        valued = often.column("key").to_numpy(), often.column("value").to_numpy()
    shared = SharedArrays(context, [frequent.column("key").to_numpy(), frequent.column("count").to_numpy(), *(trie.arrays() if whole else valued)])
    tokens, distinct, ends = totals["tokens"], totals["distinct"], totals["texts"]
    norm = float(np.log10(tokens + 0.5 * (distinct + 1)))
    rest = [c for c in docs.columns if c != "text"]
    added = pa.schema({"n_tokens": pa.int64(), "n_known": pa.int64(), "train_tokens": pa.int64(), "base_score": pa.float64(),
                       "score": pa.float64(), "_rare": pa.list_(pa.int64()), "_grams": pa.list_(pa.int64())})

    def add(batches):
        keys, counts, *others = shared.load()
        trie = Trie.of_arrays(others) if whole else None
        for batch in (batch.slice(at, 512) for batch in batches for at in range(0, len(batch), 512)):
            lower = lowered(batch.column(len(rest)))
            texts = lower.cast(pa.binary()).to_pylist()
            doc, each, words = split_words(lower)
            hashes = word_keys(words)
            there, count = Trie._find(keys, counts, hashes)
            sure = there | all_sent
            base = np.where(sure, np.log10(count + 0.5) - norm, 0.0)
            n = np.bincount(doc, minlength=len(texts)) + 1
            known = np.bincount(doc, there[each], len(texts)) + (ends > 0)
            unigram = np.bincount(doc, base[each], len(texts)) + np.log10(ends + 0.5) - norm
            rare = [[] for _ in texts]
            for i in np.flatnonzero(~sure[each]):
                rare[doc[i]].append(int(hashes[each[i]]))
            total, left = np.zeros(len(texts)), [[] for _ in texts]
            for chunk, starts, grams in segments(texts):
                at = np.argsort(grams)
                ordered = grams[at].view(np.int64)
                fresh = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]])
                value, times = np.empty(len(grams)), np.diff(fresh, append=len(grams))
                if trie:
                    value[at] = np.repeat(trie.log10(ordered[fresh]), times)
                else:
                    there, found = Trie._find(*others, ordered[fresh])
                    value[at] = np.repeat(found, times)
                    missing = np.sort(at[np.repeat(~there, times)])
                    for i, part in zip(chunk, np.split(grams[missing].view(np.int64), np.searchsorted(missing, starts[1:]))):
                        left[i].append(part)
                np.add.at(total, chunk, np.add.reduceat(value, starts))
            new = [n, known.astype(np.int64), np.full(len(texts), tokens), unigram, total, rare,
                   [np.concatenate(parts) if parts else [] for parts in left]]
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(rest)], *(pa.array(x, f.type) for x, f in zip(new, added))],
                                             [*rest, *added.names])

    schema = StructType([*docs.select(*rest).schema, *from_arrow_schema(added)])
    scored = docs.select(*rest, "text").mapInArrow(add, schema)
    if all_sent and whole:
        return scored.drop("_rare", "_grams")
    scored = staged(scored.withColumn("_row", F.monotonically_increasing_id()), "scores")
    if not all_sent:
        count = F.coalesce("count", F.lit(0))
        found = (scored.select("_row", F.explode("_rare").alias("key")).join(table.where(F.col("count") < least), "key", "left")
                       .groupBy("_row").agg(F.sum(F.log10(count + 0.5) - norm).alias("_base"), F.count("count").alias("_known")))
        scored = (scored.join(found, "_row", "left")
                        .withColumns({"n_known": F.col("n_known") + F.coalesce("_known", F.lit(0)),
                                      "base_score": F.col("base_score") + F.coalesce("_base", F.lit(0.0))})
                        .drop("_base", "_known"))
    if not whole:
        asked = scored.select("_row", F.explode("_grams").alias("key"))
        found = (asked.join(gram_values(grams, asked.select("key").distinct(), short, parts), "key")
                      .groupBy("_row").agg(F.sum("value").alias("_value")))
        scored = (scored.join(found, "_row", "left")
                        .withColumn("score", F.col("score") + F.coalesce("_value", F.lit(0.0))).drop("_value"))
    return scored.drop("_row", "_rare", "_grams")
