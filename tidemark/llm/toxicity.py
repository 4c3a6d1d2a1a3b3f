"""Toxicity scores from a bag of subword embeddings under a linear softmax.

A text is the bag of its distinct words, a word the bag of its character
n-grams, so an unseen spelling shares most of its vectors with known ones. The
vectors are averaged over the text and scored by a linear softmax over two
classes; both are trained together by dual averaging, whose steps don't depend
on how thinly a subword is spread over long texts.

The model is fitted on at most ``sample`` labelled documents, the first by a
hash of doc_id, and of rows that share a doc_id on one. Scoring sees every document and whole texts. Because the model
is linear after the average, a word's share in the score is one number, kept
for the next text that has the word.

A null text, one without words, or one of unknown subwords gets the score of
an empty bag. Rows without a label or doc_id are not learnt from. With labels of
one kind only or none, all documents get the same score.
"""

from __future__ import annotations

from collections.abc import Iterable
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tidemark.llm.common import staged

BUCKETS = 1 << 18
#: Words whose share is remembered in each Python worker.
REMEMBERED = 200_000


def subwords(word: bytes) -> list[int]:
    """Buckets of a word's character n-grams of 3 to 5 bytes and of the whole word, ends marked."""
    marked = b"<" + word + b">"
    grams = [crc32(marked[i:i + n]) for n in (3, 4, 5) for i in range(len(marked) - n + 1)]
    return [g % BUCKETS for g in (*grams, crc32(marked))]


def distinct_words(text: bytes | None) -> list[bytes]:
    """The different words of a text, sorted."""
    return sorted(set((text or b"").lower().split()))


class Bags:
    """Texts as bags of the subwords of their different words.

    Subwords are held once for each word, and a text as the numbers of its words.
    """

    def __init__(self, texts: Iterable[list[bytes]]):
        numbers: dict[bytes, int] = {}
        self.texts = [np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int32) for words in texts]
        grams = [np.array(subwords(w), np.int32) for w in numbers]
        self.size = np.array([len(g) for g in grams], np.int64)
        self.start = np.cumsum(self.size) - self.size
        self.grams = np.concatenate(grams) if grams else np.zeros(0, np.int32)

    def of(self, chosen: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """Where the subwords of some texts lie in ``grams``, text by text, and how many each text has."""
        words = np.concatenate([self.texts[i] for i in chosen])
        size = self.size[words]
        places = np.repeat(self.start[words] - np.cumsum(size) + size, size) + np.arange(size.sum())
        return places, np.array([self.size[self.texts[i]].sum() for i in chosen])


def train(bags: Bags, labels: np.ndarray, width: int = 4, epochs: int = 5, rate: float = 100.0,
          agreement: float | None = None, least: int = 5, batch: int = 64, seed: int = 0) -> tuple[np.ndarray, float]:
    """Train embeddings and softmax together; return each subword's share in the log-odds, and the bias.

    An embedding is the sum of all pulls on it so far over the root of their
    summed squares. Pulls that agree make this ratio grow, random ones don't;
    below ``agreement`` the embedding stays at zero, and so it does for subwords
    in fewer than ``least`` documents. So no document is learnt by heart. Unless
    given, ``agreement`` rises from 2.5 to 5 with the number of documents.
    """
    agreement = agreement or min(5.0, max(2.5, len(bags.texts) ** 0.5 / 16))
    random = np.random.default_rng(seed)
    seen = np.zeros(BUCKETS, np.int32)
    for i in (i for i, words in enumerate(bags.texts) if len(words)):
        seen[np.unique(bags.grams[bags.of([i])[0]])] += 1
    known = np.flatnonzero(seen >= least)
    place = np.full(BUCKETS, len(known), np.int32)  # the last row is for all others
    place[known] = np.arange(len(known))
    placed = place[bags.grams]
    vectors = np.zeros((len(known) + 1, width))
    pulls, squares = np.zeros_like(vectors), np.full(len(known) + 1, 1e-30)
    softmax, bias = random.normal(0, 0.5, (width, 2)), np.log(np.bincount(labels, minlength=2) + 1.0)
    past = [np.full_like(softmax, 1e-8), np.full_like(bias, 1e-8)]
    for _ in range(epochs):
        order = random.permutation(len(bags.texts))
        for at in range(0, len(order), batch):
            chosen = [i for i in order[at:at + batch] if len(bags.texts[i])]
            if not chosen:
                continue
            places, sizes = bags.of(chosen)
            grams = placed[places]
            text = np.add.reduceat(vectors[grams], np.r_[0, np.cumsum(sizes)[:-1]], axis=0) / sizes[:, None]
            odds = text @ softmax + bias
            wrong = np.exp(odds - odds.max(1, keepdims=True))
            wrong = wrong / wrong.sum(1, keepdims=True) - np.eye(2)[labels[chosen]]
            pull = np.repeat((wrong @ softmax.T) / sizes[:, None], sizes, axis=0)
            slope = np.stack([np.bincount(grams, pull[:, k], len(vectors)) for k in range(width)], 1)
            slope[-1] = 0
            pulls += slope
            squares += (slope ** 2).sum(1)
            root = np.sqrt(squares)[:, None]
            ratio = np.sqrt((pulls ** 2).sum(1, keepdims=True)) / root
            vectors = -rate * pulls / root * np.maximum(0, 1 - agreement / np.maximum(ratio, 1e-9))
            for weight, old, step in ((softmax, past[0], text.T @ wrong), (bias, past[1], wrong.sum(0))):
                old += step ** 2
                weight -= 0.1 * step / np.sqrt(old)
    share = np.zeros(BUCKETS, np.float32)
    share[known] = vectors[:-1] @ (softmax[:, 1] - softmax[:, 0])
    return share, float(bias[1] - bias[0])


def fit(docs: DataFrame, labels: DataFrame, sample: int = 8000) -> tuple[np.ndarray, float]:
    """Fit the model on at most ``sample`` documents with a label in ``labels`` (doc_id, toxic)."""
    drawn = (labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
                   .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))

    def words(batches):
        for batch in batches:
            texts = [b" ".join(distinct_words(x.as_py())) for x in batch.column(1).cast(pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.binary())], ["toxic", "words"])

    drawn = staged(drawn.select("doc_id", F.col("toxic").cast("int").alias("toxic")), "labels")
    one_text = F.min_by("text", F.xxhash64("text")).alias("text")  # however many rows have the doc_id
    rows = (docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").groupBy("doc_id", "toxic").agg(one_text).select("toxic", "text")
                .mapInArrow(words, "toxic int, words binary").toArrow())
    return train(Bags(x.as_py().split() for x in rows.column("words")), rows.column("toxic").to_numpy().astype(np.int64))


def score(docs: DataFrame, model: tuple[np.ndarray, float], name: str = "toxicity") -> DataFrame:
    """Add a column ``name``, the probability that the text is toxic; all columns are kept, so none may have this name."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    column = docs.columns.index("text")

    def add(batches):
        share, bias = shared.value
        known: dict[bytes, tuple[float, int]] = {}
        for batch in batches:
            odds = []
            for text in batch.column(column).cast(pa.binary()):
                total, n = 0.0, 0
                for word in set((text.as_py() or b"").lower().split()):
                    if word not in known:
                        if len(known) >= REMEMBERED:
                            known.clear()
                        grams = subwords(word)
                        known[word] = float(share[grams].sum(dtype=np.float64)), len(grams)
                    total, n = total + known[word][0], n + known[word][1]
                odds.append(total / max(n, 1) + bias)
            scores = 1 / (1 + np.exp(-np.clip(np.array(odds), -500, 500)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())],
                                             [*batch.schema.names, name])

    return docs.mapInArrow(add, StructType([*docs.schema, StructField(name, DoubleType())]))
