"""Nearest vectors by cosine, with a vantage-point tree in each shard.

A tree node splits its vectors by their distance to a vantage point. By the
triangle inequality a side can be left out if the query's own distance to the
border is larger than that to the worst neighbour found so far. The distance
to the border is first multiplied by ``relaxation``: at 1 the search is exact,
larger factors visit fewer nodes and may miss neighbours.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SHARD_VECTORS = 16_384
QUERY_BLOCK = 8_192
LEAF_VECTORS = 256
RESULT = "query_id long, vec_id long, score double"


class VantageTree:
    """A tree over different vectors of length 1. Distances are those of the straight line."""

    def __init__(self, vectors: np.ndarray, seed: int = 0):
        self.vectors = vectors
        self.random = np.random.default_rng(seed)
        self.root = self.split(np.arange(len(vectors)))

    def split(self, members: np.ndarray):
        """A leaf is an array of vectors, a node its vantage point, border and two sides."""
        if len(members) <= LEAF_VECTORS:
            return members
        vantage = self.vectors[self.random.choice(members)]
        distance = straight(self.vectors[members] @ vantage)
        border = np.median(distance)
        inner = distance < border
        if not inner.any():
            return members  # all equally far: nothing to tell apart
        return vantage, border, self.split(members[inner]), self.split(members[~inner])

    def search(self, queries: np.ndarray, k: int, relaxation: float = 1.0) -> tuple[np.ndarray, np.ndarray]:
        """Index and rounded cosine of each query's k nearest, ties to the smaller index; -1 where there are fewer."""
        index = np.full((len(queries), k), -1)
        cosine = np.full((len(queries), k), -np.inf)

        def visit(node, active: np.ndarray) -> None:
            if not len(active):
                return
            if isinstance(node, np.ndarray):
                found = np.round(queries[active] @ self.vectors[node].T, 12)
                better = found.max(1) >= cosine[active, -1]
                active, found = active[better], found[better]
                both = np.concatenate([cosine[active], found], axis=1)
                which = np.concatenate([index[active], np.broadcast_to(node, found.shape)], axis=1)
                order = np.lexsort((which, -both))[:, :k]
                cosine[active] = np.take_along_axis(both, order, 1)
                index[active] = np.take_along_axis(which, order, 1)
                return
            vantage, border, inner, outer = node
            distance = straight(queries[active] @ vantage)
            inside = distance < border
            visit(inner, active[inside])
            visit(outer, active[~inside])
            gap = np.abs(distance - border) * relaxation
            reach = gap <= straight(cosine[active, -1]) + 1e-6
            visit(outer, active[inside & reach])
            visit(inner, active[~inside & reach])

        visit(self.root, np.arange(len(queries)))
        return index, cosine


def straight(cosine: np.ndarray) -> np.ndarray:
    """Distance of two vectors of length 1."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def nearest_in_shard(vectors: pd.DataFrame, queries: pd.DataFrame, k: int, relaxation: float) -> pd.DataFrame:
    """The k nearest of a shard for each query, with scores from the vectors as they are."""
    if vectors.empty or queries.empty:
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
    vectors = vectors.sort_values("vec_id")
    values = np.stack(vectors["embedding"]).astype(float)
    asked = np.stack(queries["embedding"]).astype(float)
    # Equal vectors stand in the tree once; of each, the k + 1 smallest ids can be among the nearest.
    _, first, group = np.unique(values, axis=0, return_index=True, return_inverse=True)
    rank = np.argsort(np.argsort(first))
    members = vectors["vec_id"].groupby(rank[group.ravel()]).apply(lambda ids: ids.to_numpy()[:k + 1])
    different = values[np.sort(first)]
    tree = VantageTree(different / np.linalg.norm(different, axis=1, keepdims=True))
    found, _ = tree.search(asked / np.linalg.norm(asked, axis=1, keepdims=True), k + 1, relaxation)
    row, column = np.nonzero(found >= 0)
    which = found[row, column]
    a, b = asked[row], different[which]
    score = (a * b).sum(1) / (np.sqrt((a * a).sum(1)) * np.sqrt((b * b).sum(1)))
    out = pd.DataFrame({"query_id": queries["vec_id"].to_numpy()[row], "vec_id": members.to_numpy()[which], "score": score})
    out = out.explode("vec_id").astype({"vec_id": "int64"})
    out = out[out["query_id"] != out["vec_id"]].sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
    return out.groupby("query_id").head(k)


def usable(vector: str) -> Column:
    """Not null or zero, and without null, infinite or undefined components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, relaxation: float = 1.0) -> DataFrame:
    """Each query's ``k`` nearest vectors by cosine, its own row left out.

    Both tables have ``vec_id`` and ``embedding``. Returns ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``; all candidates if they are fewer.
    Ties go to the smaller id. Vectors that are null or zero or have null or
    non-finite components take no part, and vectors of different length don't
    meet. Every vector is in one shard and searched by each block of queries;
    neither grows with the data.
    """
    vectors, queries = (df.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").filter(usable("embedding"))
                        for df in (vectors, queries))
    shards = vectors.count() // SHARD_VECTORS + 1
    blocks = queries.count() // QUERY_BLOCK + 1

    def part(n: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(n))

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)).cast("array<long>"))

    size = F.size("embedding").alias("size")
    sharded = vectors.select("*", size, part(shards).alias("shard"), every(blocks).alias("block"))
    asked = queries.select("*", size, part(blocks).alias("block"), every(shards).alias("shard"))
    key = ["size", "shard", "block"]
    found = sharded.groupBy(key).cogroup(asked.groupBy(key)).applyInPandas(
        lambda a, b: nearest_in_shard(a, b, k, relaxation), RESULT)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 nearest vectors of every fiftieth one."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return nearest(vectors, vectors.filter(F.col("vec_id") % 50 == 0))
