"""Approximate nearest neighbours by collision counting.

Vectors are projected on random lines, and each line keeps its vectors in order
of their projection. A search opens a window around the query's own projection
on every line and widens all windows together, which stands for hashing anew
with ever wider buckets. A vector that lies in enough windows at once is
compared with the query exactly. The search ends when the wanted number of
vectors lies nearer than the radius the windows stand for.

The index holds every vector, in blocks of bounded size, and queries are packed
into batches of bounded size. Spark shuffles each batch to each block; a broadcast
would gather the copies of all batches on the driver.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.sources.staging import stored

LINES = 48
# A vector at the search radius lies in a line's window with probability 0.87;
# it is compared once it lies in this share of them.
HALF_WIDTH = 1.5
COLLISION_SHARE = 0.7
GROWTH = 1.25

BLOCK_VECTORS = 8192
BATCH_QUERIES = 4096


def usable(vector: Column) -> Column:
    """Whether a vector takes part: not null, not all zero, all components finite."""
    odd = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.coalesce(F.exists(vector, lambda x: x != 0) & ~F.exists(vector, odd), F.lit(False))


@lru_cache(maxsize=4)
def _lines(dimension: int) -> np.ndarray:
    return np.random.default_rng(dimension).standard_normal((dimension, LINES))


def _dealt(vectors: DataFrame, size: int) -> tuple[DataFrame, int]:
    """The usable vectors with a ``block`` of about ``size`` of them, and the number of blocks; equal ids share a block."""
    sound = vectors.select("vec_id", F.col("vec").cast("array<double>").alias("vec")).filter(usable(F.col("vec")) & F.col("vec_id").isNotNull())
    blocks = max(1, -(-sound.count() // size))
    return sound.select("*", F.size("vec").alias("dimension"), F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block")), blocks


def _distinct(rows) -> tuple[np.ndarray, np.ndarray]:
    """Ids in order and their vectors; of rows with one id, the smallest vector."""
    rows = rows.assign(vec=rows["vec"].map(tuple)).sort_values(["vec_id", "vec"]).drop_duplicates("vec_id")
    return rows["vec_id"].to_numpy(np.int64), np.array(rows["vec"].to_list())


def build_index(vectors: DataFrame) -> tuple[DataFrame, int]:
    """One row for each block of ``vectors`` (``vec_id`` long, ``vec``): its ids, vectors and sorted lines; and the number of blocks."""
    def build(rows):
        import pandas as pd

        ids, matrix = _distinct(rows)
        projected = (matrix @ _lines(matrix.shape[1])).T
        order = np.argsort(projected, axis=1, kind="stable").astype(np.int32)
        return pd.DataFrame({"dimension": [matrix.shape[1]], "block": [rows["block"].iloc[0]], "ids": [ids.tobytes()],
                             "vectors": [matrix.tobytes()], "sorted_lines": [np.take_along_axis(projected, order, 1).tobytes()],
                             "members": [order.tobytes()]})

    dealt, blocks = _dealt(vectors, BLOCK_VECTORS)
    return stored(dealt.groupBy("dimension", "block").applyInPandas(
        build, "dimension int, block int, ids binary, vectors binary, sorted_lines binary, members binary"), "vector-index"), blocks


def search_block(query: np.ndarray, centre: np.ndarray, query_id: int, ids: np.ndarray, matrix: np.ndarray, lines: np.ndarray,
                 members: np.ndarray, k: int) -> list[tuple[float, int]]:
    """The nearest ``k`` of a block's vectors to a query with the projections ``centre``, as (distance, id)."""
    n = len(ids)
    low = high = np.array([np.searchsorted(line, c) for line, c in zip(lines, centre)])
    collisions, distance = np.zeros(n, dtype=np.int64), np.full(n, np.inf)
    compared = ids == query_id
    radius = 0.05 * float(np.median(lines[:, -1] - lines[:, 0])) or 1.0
    wanted = min(k, int(n - compared.sum()))
    while wanted:
        new_low = np.array([np.searchsorted(line, c - HALF_WIDTH * radius, "left") for line, c in zip(lines, centre)])
        new_high = np.array([np.searchsorted(line, c + HALF_WIDTH * radius, "right") for line, c in zip(lines, centre)])
        entered = [members[i, a:b] for i in range(LINES) for a, b in ((new_low[i], low[i]), (high[i], new_high[i]))]
        collisions += np.bincount(np.concatenate(entered), minlength=n)
        low, high = new_low, new_high
        found = np.flatnonzero((collisions >= COLLISION_SHARE * LINES) & ~compared)
        distance[found] = np.sqrt(((matrix[found] - query) ** 2).sum(axis=1))
        compared[found] = True
        if np.count_nonzero(distance <= radius) >= wanted or compared.all():
            break
        radius *= GROWTH
    best = np.lexsort((ids, distance))[:wanted]
    return [(float(distance[i]), int(ids[i])) for i in best]


def _shuffled(rows: DataFrame, blocks: int) -> DataFrame:
    """Rows dealt by block into as many tasks as there are blocks, since a block is much work for its size."""
    return rows.repartition(blocks, "dimension", "block")


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nearest of ``vectors`` to each of ``queries`` by Euclidean distance.

    Both have ``vec_id`` (long) and ``vec``. Returns ``query_id``, ``rank``
    (from 1), ``vec_id`` and ``score`` (the exact distance); ties go to the
    smaller id, and a vector is never its own neighbour. Vectors that are
    null, zero or not finite take no part, nor do those of another dimension
    than the query's. Rows with one id count once, with their smallest vector.
    With fewer than ``k`` candidates all are returned. Other columns are ignored.
    """
    index, blocks = build_index(vectors)

    def pack(rows):
        import pandas as pd

        ids, matrix = _distinct(rows)
        return pd.DataFrame({"dimension": [matrix.shape[1]], "query_ids": [ids.tobytes()], "queries": [matrix.tobytes()]})

    packed = _dealt(queries, BATCH_QUERIES)[0].groupBy("dimension", "block").applyInPandas(pack, "dimension int, query_ids binary, queries binary")
    asked = stored(packed, "vector-queries").withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def search(pairs):
        import pandas as pd

        for part in pairs:
            for b in part.itertuples():
                ids = np.frombuffer(b.ids, dtype=np.int64)
                block = (ids, np.frombuffer(b.vectors).reshape(len(ids), -1), np.frombuffer(b.sorted_lines).reshape(LINES, -1),
                         np.frombuffer(b.members, dtype=np.int32).reshape(LINES, -1))
                matrix = np.frombuffer(b.queries).reshape(-1, b.dimension)
                found = [(q, i, d) for q, v, c in zip(np.frombuffer(b.query_ids, dtype=np.int64).tolist(), matrix, matrix @ _lines(b.dimension))
                         for d, i in search_block(v, c, q, *block, k)]
                yield pd.DataFrame(found, columns=["query_id", "vec_id", "score"]).astype(
                    {"query_id": "int64", "vec_id": "int64", "score": "float64"})

    pairs = _shuffled(index, blocks).join(_shuffled(asked, blocks).hint("merge"), ["dimension", "block"])
    found = pairs.mapInPandas(search, "query_id long, vec_id long, score double")
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id")))
    return ranked.filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
