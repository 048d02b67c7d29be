"""Find near vectors by a permutation index.

A few vectors of the corpus serve as pivots.  Each vector is represented by its nearest
pivots in order.  An inverted file lists for each pivot the vectors near it and the place it
takes in their order.  For a query, the places of its own pivots give the footrule distance,
how far the pivots are out of place, to every vector.  The closest by that measure are
reranked by the exact inner product.

Vectors are dealt into blocks of bounded size, each with its own inverted file, and each
block of queries meets each block of vectors.  The larger a block, the smaller the part of it
that is reranked.  Of equal vectors only as many copies as can be in a result, those with the
smallest ids, are searched.  Repeated rows are equal vectors.

Vectors that are null, zero or of a length other than the most common one, or that hold null,
NaN or infinite components, take no part.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanfunnel.llm.common import read_table, stage

PIVOTS = 256
PLACES = 64
VECTORS_PER_BLOCK = 16_384
QUERIES_PER_BLOCK = 2048
RERANKED = 4.0  # times n^(2/3) of a block's n vectors; finds over 0.9 of the true neighbours at any size measured


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """Rows of vec_id and embedding that can take part."""
    infinite = F.lit(float("inf")).cast("double")
    sound = F.forall("embedding", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < infinite), F.lit(False)))
    filled = vectors.select(F.col("vec_id").cast("long"), "embedding").filter(
        F.col("embedding").isNotNull() & sound & F.exists("embedding", lambda x: x != 0))
    common = filled.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return filled.filter(F.size("embedding") == (common["n"] if common else 0))


class PermutationIndex:
    """The inverted files of one block of vectors."""

    def __init__(self, vectors: np.ndarray, pivots: np.ndarray):
        self.vectors, self.pivots = vectors, pivots
        self.places = min(PLACES, len(pivots))
        order = self.nearest_pivots(vectors)
        by_pivot = np.argsort(order, axis=None, kind="stable")
        self.posted, self.place = np.divmod(by_pivot, self.places)
        self.begin = np.searchsorted(order.ravel()[by_pivot], np.arange(len(pivots) + 1))

    def nearest_pivots(self, vectors: np.ndarray) -> np.ndarray:
        return np.argsort(-(vectors @ self.pivots.T), axis=1, kind="stable")[:, :self.places]

    def candidates(self, order: np.ndarray, count: float) -> np.ndarray:
        """The vectors with the least footrule distance to a query's pivots; ties by position.

        A pivot absent from a list counts as next after its end.  Each shared pivot then
        brings the distance down by twice what it lies before the end in both lists.
        """
        if count >= len(self.vectors):
            return np.arange(len(self.vectors))
        shared = np.zeros(len(self.vectors), np.int64)
        for place, pivot in enumerate(order):
            part = slice(self.begin[pivot], self.begin[pivot + 1])
            shared[self.posted[part]] += self.places - np.maximum(self.place[part], place)
        rank = np.arange(len(shared)) - shared * len(shared)
        return np.argpartition(rank, int(count))[:int(count)]


def nearest_vectors(vectors: DataFrame, is_query: Column, n_nearest: int = 20,
                    reranked: float = RERANKED) -> DataFrame:
    """query_id, rank from 1, vec_id and score of the nearest vectors to each query but itself.

    ``reranked`` times n^(2/3) vectors of each block of n are compared exactly; with infinity all are.
    """
    usable = stage(usable_vectors(vectors), "vectors")
    copy = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    searched = stage(usable.withColumn("copy", copy).filter(F.col("copy") <= n_nearest + 1).drop("copy"), "distinct-vectors")
    chosen = searched.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).collect()
    pivots = np.array([r["embedding"] for r in chosen], np.float64)
    queries = usable.filter(is_query)
    n_blocks = math.ceil(searched.count() / VECTORS_PER_BLOCK) or 1
    n_query_blocks = math.ceil(queries.count() / QUERIES_PER_BLOCK) or 1

    def search(key: tuple, block: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found: dict[str, list] = {"query_id": [], "vec_id": [], "score": []}
        if len(block) and len(asked):
            block = block.sort_values("vec_id")
            ids = block["vec_id"].to_numpy()
            index = PermutationIndex(np.stack(block["embedding"]).astype(np.float64), pivots)
            count = max(2 * n_nearest, reranked * len(block) ** (2 / 3))
            points = np.stack(asked["embedding"]).astype(np.float64)
            for query_id, point, order in zip(asked["vec_id"], points, index.nearest_pivots(points)):
                near = index.candidates(order, count)
                near = near[ids[near] != query_id]
                scores = index.vectors[near] @ point
                best = np.lexsort((ids[near], -scores))[:n_nearest]
                found["query_id"] += [query_id] * len(best)
                found["vec_id"] += ids[near[best]].tolist()
                found["score"] += scores[best].tolist()
        return pd.DataFrame(found).astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})

    def dealt(rows: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        """Each row in its own block, for every block of the other side."""
        return rows.select("vec_id", "embedding", F.pmod(F.xxhash64("vec_id"), F.lit(own_blocks)).cast("int").alias(own),
                           F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1))).alias(other))

    near = (dealt(searched, "block", n_blocks, "asked", n_query_blocks).groupBy("block", "asked")
            .cogroup(dealt(queries, "asked", n_query_blocks, "block", n_blocks).groupBy("block", "asked"))
            .applyInPandas(search, "query_id long, vec_id long, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return near.withColumn("rank", rank).filter(F.col("rank") <= n_nearest).select("query_id", "rank", "vec_id", "score")


def neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors to every twentieth vector."""
    return nearest_vectors(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)
