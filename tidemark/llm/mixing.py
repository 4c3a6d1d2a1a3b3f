"""Mixing sources to target weights by weighted fair queueing.

Every source is a queue of its documents in shuffled order, repeated as often
as the mix may repeat a document. A document's virtual finish time is the
number of words its source has given up to its end, divided by the source's
target. Served in this order, all sources reach their targets together, at
virtual time 1, which is also where the total budget is used up: the mix is the
documents up to that time, sorted by it. Of the document that a source is
giving at that moment, the words due are taken.

Null sources are a source of their own, sorted last. Documents without words
take part but give nothing. Rows that repeat a document are documents too. With
no words at all, every target is 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.common import WORD, running_total, staged, word_count


def source_targets(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """(source, source_size, target): how many words the mix takes from each source.

    Sources in code point order weigh ``weights``, repeating, and share
    ``share`` times all words. No target passes ``most`` times its source's
    size; what is cut off there goes to the others by weight. For any set of
    sources held at their limit, the level at which the rest share what is left
    is at most the right one, so the right level is the largest over such sets,
    taken in the order in which sources reach their limit. The windows run over
    one row per source.
    """
    sources = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    sources = sources.withColumn("_weight", weight).withColumn("_limit", most * F.col("source_size"))
    everyone = Window.partitionBy()
    first_full = (Window.orderBy(F.col("_limit") / F.col("_weight"), F.col("source").asc_nulls_last())
                        .rowsBetween(Window.unboundedPreceding, -1))
    held = F.coalesce(F.sum("_limit").over(first_full), F.lit(0.0))
    sharing = F.sum("_weight").over(everyone) - F.coalesce(F.sum("_weight").over(first_full), F.lit(0.0))
    sources = sources.withColumn("_level", (share * F.sum("source_size").over(everyone) - held) / sharing)
    level = F.max("_level").over(everyone)
    return sources.select("source", "source_size", F.least("_limit", level * F.col("_weight")).alias("target"))


def queue(docs: DataFrame, seed: int = 0, **targets) -> DataFrame:
    """Add source_size, target and ``queued``: the words that the source gives before this document.

    ``docs`` has doc_id, source and size (words), and is read several times.
    The targets are staged, so that Spark broadcasts them if they are small.
    """
    goals = staged(source_targets(docs, **targets), "targets").withColumnRenamed("source", "_source")
    named = docs.withColumn("_queue", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")))
    queued = running_total(named, "_queue", F.xxhash64(F.lit(seed), "doc_id", "size"), F.col("size"), "queued",
                           ties=["doc_id", "size"])
    return queued.join(goals, F.col("source").eqNullSafe(F.col("_source"))).drop("_queue", "_source")


def _due(turn: int):
    """Words taken from a document when its source passes it for the (turn + 1)th time."""
    begin = F.col("queued") + turn * F.col("source_size")
    return F.greatest(F.lit(0), F.least("size", F.floor("target") - begin)).cast("long")


def taken_words(docs: DataFrame, most: float = 2.0, **options) -> DataFrame:
    """One row per document: doc_id, size, source_size, target of its source, words taken, repeats counted."""
    turns = range(-int(-most // 1))
    return queue(docs, most=most, **options).select(
        "doc_id", "size", "source_size", "target", sum((_due(t) for t in turns), F.lit(0)).cast("long").alias("taken"))


def mix(docs: DataFrame, most: float = 2.0, **options) -> DataFrame:
    """The mixed documents with their own columns, in the order of the mix.

    A document taken twice has two rows. A text of which only some words are
    due ends with the last of them, and ``n_chars``, if there, follows it.
    """
    turns = range(-int(-most // 1))
    sized = docs.withColumnsRenamed({c: f"_own_{c}" for c in docs.columns if c not in ("doc_id", "source", "text")})
    copies = (queue(sized.withColumn("size", word_count(F.col("text"))), most=most, **options)
              .withColumn("_copy", F.explode(F.array(*[F.struct(
                  _due(t).alias("due"),
                  F.try_divide(F.col("queued") + t * F.col("source_size") + F.col("size"), F.col("target")).alias("finish"),
                  F.lit(t).alias("turn")) for t in turns])))
              .where((F.col("_copy.due") > 0) | ((F.col("size") == 0) & (F.col("_copy.turn") == 0))))
    words = F.regexp_extract_all("text", F.lit(r"[\x20\x09-\x0D]*" + WORD), F.lit(0))
    cut = F.col("_copy.due") < F.col("size")
    text = F.when(cut, F.array_join(F.slice(words, 1, F.col("_copy.due").cast("int")), "")).otherwise(F.col("text"))
    mixed = copies.withColumn("text", text).orderBy("_copy.finish", "doc_id")
    out = {c: F.col(c if c in ("doc_id", "source", "text") else f"_own_{c}") for c in docs.columns}
    if "n_chars" in out:
        out["n_chars"] = F.when(cut, F.length("text")).otherwise(out["n_chars"]).cast(docs.schema["n_chars"].dataType)
    return mixed.select(*[c.alias(name) for name, c in out.items()])
