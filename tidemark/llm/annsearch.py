"""Near-duplicate embeddings by product quantisation over inverted lists.

A bounded sample fits the coarse centres and, on what they leave over, a small
codebook for each part of the vector. Every distinct vector is then listed under
its nearest centre with the codes of its residual. As a query it probes its own
list and each whose border is close (a link counts for both vectors, even if only one probes the other's list): a near vector's step towards any one border
is seldom over three times its length by the root of the dimensions. In a list, table look-ups give the distance between the query and each
coded vector; how far a vector lies from its own code is known, so those that may
be near are kept without loss, and their exact cosine decides.

Vectors that are null, zero, or hold null or non-finite components link with
nothing. Each number of components is fitted and compared on its own. Equal vectors are compared once and counted as often as they occur.
Long lists are cut into blocks, compared block by block.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tidemark.llm.common import staged
from tidemark.operators.graph import connected_components

PLACED = pa.schema({"vector": pa.int64(), "copies": pa.int64(), "values": pa.list_(pa.float32()), "home": pa.int32(),
                    "list": pa.int32(), "codes": pa.binary(), "error": pa.float64(), "query": pa.bool_()})
FOUND = pa.schema({"vector": pa.int64(), "root": pa.int64(), "links": pa.int64()})


def kmeans(points: np.ndarray, k: int, rounds: int = 8, seed: int = 0) -> np.ndarray:
    """Centres of at most ``k`` clusters."""
    random = np.random.default_rng(seed)
    centres = points[random.choice(len(points), min(k, len(points)), replace=False)].copy()
    for _ in range(rounds):
        near = nearest(points, centres)
        for i in np.unique(near):
            centres[i] = points[near == i].mean(0)
    return centres


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between all rows of two small arrays."""
    return np.maximum((a ** 2).sum(1)[:, None] + (b ** 2).sum(1) - 2 * a @ b.T, 0)


def nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.concatenate([squared(points[i:i + 4096], centres).argmin(1) for i in range(0, len(points), 4096)])


def fit(sample: np.ndarray, lists: int, parts: int = 8, codes: int = 64) -> tuple[np.ndarray, list[np.ndarray]]:
    """Coarse centres, and a codebook for each part of the residuals."""
    centres = kmeans(sample, lists)
    rest = sample - centres[nearest(sample, centres)]
    return centres, [kmeans(part, codes) for part in np.array_split(rest, min(parts, sample.shape[1]), axis=1)]


def to_border(units: np.ndarray, centres: np.ndarray, own, other) -> np.ndarray:
    """How far each vector is from the border between its own centre's region and another one's."""
    step = centres[own] - centres[other]
    middle = (centres[own] + centres[other]) / 2
    return ((units - middle) * step).sum(1) / (np.sqrt((step ** 2).sum(-1)) + 1e-12)


def connected(near: np.ndarray) -> np.ndarray:
    """The smallest position that each hangs together with; ``near`` is a symmetric matrix."""
    label = np.arange(len(near))
    while True:
        least = np.where(near, label, len(near)).min(1, initial=len(near))
        least = np.minimum(label, least)
        least = least[least]
        if (least == label).all():
            return label
        label = least


def distinct_vectors(vectors: DataFrame) -> DataFrame:
    """(vector, copies, values): usable vectors, once each, ``vector`` a hash of the values."""
    values = F.col("embedding").cast("array<float>")
    bad = F.exists(values, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    some = F.exists(values, lambda x: x != 0)
    return (vectors.where(F.coalesce(some & ~bad, F.lit(False))).select(values.alias("values"))
                   .select(F.xxhash64("values").alias("vector"), "values")
                   .groupBy("vector").agg(F.count(F.lit(1)).alias("copies"), F.first("values").alias("values")))


def _unit(values: np.ndarray) -> np.ndarray:
    """Rows at length one, in double precision; scaled first, so that no square overflows."""
    rows = values.astype(np.float64)
    rows /= np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def near_vectors(distinct: DataFrame, cosine: float = 0.95, sample: int = 20_000, block: int = 2048) -> DataFrame:
    """(vector, root, links): how many near vectors one comparison found, and one that they connect it to.

    ``sample`` bounds the vectors that fit centres and codebooks, and with them
    the number of lists, for each length; ``distinct`` is read several times.
    """
    lengths = sorted(r[0] for r in distinct.select(F.size("values")).distinct().collect())
    found = [_near_in_length(distinct.where(F.size("values") == n), cosine, sample, block) for n in lengths]
    return reduce(DataFrame.union, found) if found else distinct.sparkSession.createDataFrame([], from_arrow_schema(FOUND))


def _near_in_length(distinct: DataFrame, cosine: float, sample: int, block: int) -> DataFrame:
    """``near_vectors`` of vectors with the same number of components, at least one."""
    spark = distinct.sparkSession
    drawn = distinct.orderBy("vector").limit(sample).select("values").toPandas()["values"]
    points = _unit(np.stack(drawn))
    lists = max(1, min(len(points) // 16, int(distinct.count() ** 0.5)))
    model = spark.sparkContext.broadcast(fit(points, lists))
    reach = float(np.sqrt(2 - 2 * cosine)) + 1e-6
    margin = 3 * reach / points.shape[1] ** 0.5

    def place(batches):
        centres, books = model.value
        between = np.sqrt(squared(centres, centres)) + 1e-12
        for batch in batches:
            if not len(batch):
                continue
            raw = batch.column("values").flatten().to_numpy().reshape(len(batch), -1)
            units = _unit(raw)
            far = squared(units, centres)
            own = far.argmin(1)
            border = (far - far.min(1, keepdims=True)) / (2 * between[own])
            border[np.arange(len(own)), own] = 0
            error, codes = np.zeros(len(own)), []
            for part, book in zip(np.array_split(units - centres[own], len(books), axis=1), books):
                codes.append(nearest(part, book))
                error += ((part - book[codes[-1]]) ** 2).sum(1)
            codes = np.stack(codes, 1).astype(np.uint8)
            asks, probed = np.nonzero(border <= margin + 1e-6)
            probes = (probed == own[asks]) | (to_border(units[asks], centres, own[asks], probed) <= margin)
            asks, probed = asks[probes], probed[probes]
            rows = np.r_[np.arange(len(own)), asks]
            n = len(own)
            flat = pa.array(raw[rows].ravel(), pa.float32())
            yield pa.RecordBatch.from_arrays([
                batch.column("vector").take(pa.array(rows)), batch.column("copies").take(pa.array(rows)),
                pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * raw.shape[1], pa.int32()), flat),
                pa.array(np.r_[own, own[asks]], pa.int32()), pa.array(np.r_[own, probed], pa.int32()),
                pa.array([c.tobytes() for c in codes] + [None] * len(asks), pa.binary()),
                pa.array(np.r_[np.sqrt(error), np.zeros(len(asks))]),
                pa.array(np.arange(len(rows)) >= n)], schema=PLACED)

    def compare(table):
        centres, books = model.value
        query = table.column("query").to_numpy()
        keys, copies = table.column("vector").to_numpy(), table.column("copies").to_numpy()
        entries, queries = np.flatnonzero(~query), np.flatnonzero(query)
        if not len(entries) or not len(queries):
            return pa.Table.from_batches([], FOUND)
        units = _unit(table.column("values").combine_chunks().flatten().to_numpy().reshape(len(keys), -1))
        codes = np.frombuffer(b"".join(table.column("codes").take(pa.array(entries)).to_pylist()), np.uint8).reshape(len(entries), -1)
        rest = units[queries] - centres[table.column("list")[0].as_py()]
        distance = np.zeros((len(queries), len(entries)))
        for k, part in enumerate(np.array_split(rest, len(books), axis=1)):
            distance += squared(part, books[k])[:, codes[:, k]]
        q, e = np.nonzero(np.sqrt(distance) <= reach + table.column("error").to_numpy()[entries])
        q, e = queries[q], entries[e]
        kept = np.concatenate([np.einsum("ij,ij->i", units[q[i:i + 65536]], units[e[i:i + 65536]]) >= cosine
                               for i in range(0, len(q), 65536)] or [np.zeros(0, bool)]) & (keys[q] != keys[e])
        q, e = q[kept], e[kept]
        seen, at = np.unique(np.r_[keys[q], keys[e]], return_inverse=True)
        near = np.zeros((len(seen), len(seen)), bool)
        near[at[:len(q)], at[len(q):]] = near[at[len(q):], at[:len(q)]] = True
        links = np.bincount(at[:len(q)], copies[e], len(seen))
        # An entry that does not probe its partner's list would not find this link itself.
        here, homes = table.column("list")[0].as_py(), table.column("home").to_numpy()[q]
        for home in np.setdiff1d(homes, [here]):
            unaware = to_border(units[entries], centres, here, home) > margin
            given = np.flatnonzero(homes == home)
            given = given[unaware[np.searchsorted(entries, e[given])]]
            links += np.bincount(at[len(q) + given], copies[q[given]], len(seen))
        return pa.table([seen, seen[connected(near)], links.astype(np.int64)], schema=FOUND)

    placed = staged(distinct.mapInArrow(place, from_arrow_schema(PLACED)), "lists")
    cuts = placed.groupBy("list").agg(*[F.ceil(F.count_if(which) / block).cast("int").alias(name)
                                        for name, which in (("entry_blocks", ~F.col("query")), ("query_blocks", F.col("query")))])
    own = lambda blocks: F.array(F.pmod(F.xxhash64("vector", "query"), F.greatest(F.lit(1), blocks)).cast("int"))
    every = lambda blocks: F.sequence(F.lit(0), F.greatest(F.lit(1), blocks) - 1)
    blocks = (placed.join(F.broadcast(cuts), "list")  # as many rows as lists
                    .withColumn("_entries", F.explode(F.when(F.col("query"), every(F.col("entry_blocks"))).otherwise(own(F.col("entry_blocks")))))
                    .withColumn("_queries", F.explode(F.when(F.col("query"), own(F.col("query_blocks"))).otherwise(every(F.col("query_blocks"))))))
    return (blocks.select(*PLACED.names, "_entries", "_queries").groupBy("list", "_entries", "_queries")
                  .applyInArrow(compare, from_arrow_schema(FOUND)))


def near_duplicates(vectors: DataFrame, cosine: float = 0.95, **options) -> DataFrame:
    """(vec_id, n_links, component_id): links to other vectors, and the smallest vec_id each hangs together with."""
    distinct = staged(distinct_vectors(vectors), "vectors")
    found = staged(near_vectors(distinct, cosine, **options), "links")
    groups = connected_components(found.where("vector != root"), "vector", "root", "vector", "_group")
    links = found.groupBy("vector").agg(F.sum("links").alias("links"))
    classes = staged(distinct.drop("values").join(links, "vector", "left").join(groups, "vector", "left")
                     .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                             F.coalesce("_group", "vector").alias("_group")), "classes")
    rows = vectors.select("vec_id", F.xxhash64(F.col("embedding").cast("array<float>")).alias("vector")).join(classes, "vector", "left")
    least = rows.where("_group is not null").groupBy("_group").agg(F.min("vec_id").alias("component_id"))
    return rows.join(least, "_group", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"))
