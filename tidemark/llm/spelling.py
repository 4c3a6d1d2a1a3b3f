"""Spelling variants: words one letter apart, grouped under the most frequent spelling.

Two words one edit apart agree before and after the edit. So every word is
listed under its text without its first half and without its second half; a
near pair meets in the list whose gap holds the edit. Lists with many words are
listed anew with narrower gaps, down to one letter, where a list has no more
words than the alphabet has letters.

Each list is sorted and scanned once per word. Neighbours in a sorted list share
a prefix, so their edit-distance rows are the same that far and are kept; only
the band within one edit of the diagonal is computed. Once a row exceeds one
edit, all words with that prefix are skipped.

Words are compared as code points. Null words are left out; an empty table gives
an empty result; extra columns are ignored; a word of any length is treated alike.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import record_batch, staged

#: A run of Latin letters, accented ones included.
LETTERS = r"[A-Za-zÀ-ÿ]+"
#: Lists with more words are cut into lists with narrower gaps.
MOST = 128

_PAIRS = pa.schema([("word", pa.string()), ("near", pa.string()), ("near_n", pa.int64())])


def letter_runs(text: Column) -> Column:
    """All runs of letters of a text, A to Z in lower case; none for a null text."""
    lower = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.regexp_extract_all(lower, F.lit(LETTERS), F.lit(0))


def vocabulary(words: DataFrame, min_length: int = 6, min_count: int = 5) -> DataFrame:
    """(word, n) of the long and frequent enough among ``words``, one row per occurrence."""
    return (words.where(F.length("word") >= min_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
                 .where(F.col("n") >= min_count))


def shared_prefix(a: str, b: str) -> int:
    """How many letters two words have in common before they first differ."""
    k = 0
    for k, (x, y) in enumerate(zip(a, b)):
        if x != y:
            return k
    return min(len(a), len(b))


def one_edit_away(query: str, words: list[str], shared: list[int]) -> list[int]:
    """Indexes of the words in a sorted list that are exactly one edit from ``query``.

    A row of the edit matrix belongs to a prefix of ``depth`` letters of the
    current word: its distances to the query's prefixes one letter shorter, as
    long, and one letter longer. Distances above one count as 2.
    """
    found, size, count = [], len(query), len(words)
    padded = query + "\0\0\0"
    rows = [(2, 0, 1)]
    t = 0
    while t < count:
        word = words[t]
        depth, length = min(shared[t], len(rows) - 1), len(word)
        del rows[depth + 1:]
        shorter, equal, longer = rows[depth]
        while depth < length:
            letter, column = word[depth], min(depth, size + 1)
            shorter = min(shorter + (depth == 0 or padded[column - 1] != letter), equal + 1, 2)
            equal = min(equal + (padded[column] != letter), longer + 1, shorter + 1, 2)
            longer = min(longer + (padded[column + 1] != letter), equal + 1, 2)
            depth += 1
            if shorter + equal + longer == 6:
                break
            rows.append((shorter, equal, longer))
        else:
            if -1 <= size - length <= 1 and rows[-1][size - length + 1] == 1:
                found.append(t)
            t += 1
            continue
        t = bisect_left(words, word[:depth] + "\U0010ffff", t + 1)
    return found


def _scan(lists: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near pairs of each list, in both directions.

    A pair of which the first difference lies behind the gap is left to the list of that gap.
    """
    for batch in lists:
        pairs = []
        for size, end, members in zip(*(batch.column(c).to_pylist() for c in ("size", "end", "members"))):
            members.sort(key=lambda m: m["middle"])
            middles = [m["middle"] for m in members]
            shared = [0] + [shared_prefix(a, b) for a, b in zip(middles, middles[1:])]
            for member in members:
                if len(member["word"]) < size:  # two shorter words meet in a list of their own
                    continue
                for t in one_edit_away(member["middle"], middles, shared):
                    other = members[t]
                    if shared_prefix(member["word"], other["word"]) >= end:
                        continue
                    pairs.append((member["word"], other["word"], other["n"]))
                    if len(other["word"]) < size:
                        pairs.append((other["word"], member["word"], member["n"]))
            if len(pairs) > 10_000:
                yield record_batch(pairs, _PAIRS)
                pairs = []
        yield record_batch(pairs, _PAIRS)


def _listed(words: DataFrame, gaps: Column) -> DataFrame:
    """Every word once for each gap (start, end): the key is what lies around it, the middle what lies in it.

    ``size`` is the length of the longer word of a pair. In a word one letter
    shorter, what follows the gap lies one letter further left.
    """
    return (words.withColumn("_gap", F.explode(gaps)).withColumns({"start": F.col("_gap.start"), "end": F.col("_gap.end")})
                 .withColumn("_after", F.col("end") + F.length("word") - F.col("size"))
                 .withColumn("key", F.concat(F.expr("substring(word, 1, start)"), F.lit("\0"),
                                             F.expr("substring(word, _after + 1, size)")))
                 .withColumn("middle", F.expr("substring(word, start + 1, _after - start)"))
                 .select("word", "n", "size", "start", "end", "key", "middle"))


def near_pairs(vocab: DataFrame) -> DataFrame:
    """(word, near, near_n): every pair of words exactly one edit apart, in both directions.

    ``vocab`` holds distinct words and their counts ``n``, and should be a staged table.
    """
    key = ["size", "start", "end", "key"]
    halves = F.expr("array(named_struct('start', 0, 'end', size div 2), named_struct('start', size div 2, 'end', size))")
    narrower = F.expr("array(named_struct('start', start, 'end', (start + end) div 2),"
                      " named_struct('start', (start + end) div 2, 'end', end))")
    sizes = F.explode(F.array(F.length("word"), F.length("word") + 1))
    lists = _listed(vocab.where(F.col("word").isNotNull()).select("word", "n", sizes.alias("size")), halves)
    done = []
    while True:
        crowded = staged(lists.groupBy(*key).agg(F.count(F.lit(1)).alias("_words"))
                              .where((F.col("_words") > MOST) & (F.col("end") - F.col("start") > 1)).drop("_words"), "crowded")
        if crowded.isEmpty():
            done.append(lists)
            break
        done.append(lists.join(crowded, key, "left_anti"))
        lists = staged(_listed(lists.join(crowded, key, "left_semi"), narrower), "narrower")
    everything = done[0]
    for part in done[1:]:
        everything = everything.unionByName(part)
    members = (everything.groupBy(*key).agg(F.collect_list(F.struct("word", "n", "middle")).alias("members"))
                         .where(F.size("members") > 1).select("size", "end", "members"))
    return members.mapInArrow(_scan, "word string, near string, near_n long")


def group_variants(vocab: DataFrame, ratio: int = 5) -> DataFrame:
    """Each word with the near word that it is probably a misspelling of.

    Adds to (word, n): ``n_near``, the number of words one edit away; ``form``,
    the most frequent of them (of equals the first in code-point order) if it is
    at least ``ratio`` times as frequent, and its count ``form_n``; ``root``,
    the word at the end of the chain of forms.
    """
    vocab = staged(vocab.select("word", "n"), "vocabulary")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    nearest = near_pairs(vocab).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    frequent = -F.col("best.less") >= F.col("n") * ratio
    variants = staged(vocab.join(nearest, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(frequent, F.col("best.near")).alias("form"), F.when(frequent, -F.col("best.less")).alias("form_n")), "forms")

    # A chain's counts grow by the ratio at each step, which bounds its length; every join doubles the steps taken.
    largest = variants.agg(F.max("n")).first()[0] or 1
    steps = 1 + int(math.log(largest, ratio))
    links = variants.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    for _ in range(steps.bit_length()):
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("_onward"))
        links = staged(links.join(onward, "root", "left").select("word", F.coalesce("_onward", "root").alias("root")), "roots")
    return variants.join(links, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
