"""Approximate nearest neighbours from a forest of hash prefixes.

Each tree gives every vector a long string of hash bits, the signs of random
projections, and keeps the strings sorted.  A query descends to the vectors with
the longest common prefix in every tree, then all trees ascend together, one bit
at a time, until there are enough candidates.  Candidates are ranked by their
exact cosine.

The vectors are dealt to blocks of bounded size, each with a forest of its own,
and queries visit every block in groups of bounded size.  A block always gives
the same share of its vectors as candidates, so recall doesn't fall as data grow.
Equal vectors of a block are indexed once, so copies don't crowd out candidates.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabcarbon.llm.common import broadcast_if_small, store

BLOCK_VECTORS = 8192
GROUP_QUERIES = 4096
TREES = 64
HASH_BITS = 32
# Matches over all trees, as a share of the block's vectors, at which the ascent ends.
CANDIDATES = 0.33
LEAST_CANDIDATES = 2000
SEED = 9


class PrefixForest:
    """Sorted hash strings of some vectors, one array for each tree."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        random = np.random.default_rng(SEED)
        self.planes = random.standard_normal((vectors.shape[1], TREES * HASH_BITS))
        hashes = self._hashes(vectors)
        self.order = np.argsort(hashes, axis=1, kind="stable")
        self.hashes = np.take_along_axis(hashes, self.order, axis=1)
        self.wanted = max(LEAST_CANDIDATES, int(CANDIDATES * len(vectors)))

    def _hashes(self, vectors: np.ndarray) -> np.ndarray:
        """One integer of ``HASH_BITS`` bits for each tree and vector."""
        signs = (vectors @ self.planes > 0).reshape(len(vectors), TREES, HASH_BITS)
        return np.ascontiguousarray((signs @ (1 << np.arange(HASH_BITS - 1, -1, -1))).T)

    def candidates(self, queries: np.ndarray):
        """For each query the positions of its candidates."""
        hashes = self._hashes(queries)
        low, high = np.zeros_like(hashes), np.full_like(hashes, len(self.vectors))
        rising = np.ones(len(queries), bool)
        for shift in range(HASH_BITS + 1):
            if not rising.any():
                break
            prefix = hashes[:, rising] >> shift << shift
            for tree in range(TREES):
                low[tree, rising] = np.searchsorted(self.hashes[tree], prefix[tree])
                high[tree, rising] = np.searchsorted(self.hashes[tree], prefix[tree] + (1 << shift))
            rising &= (high - low).sum(0) < self.wanted
        for i in range(len(queries)):
            met = np.zeros(len(self.vectors), bool)
            for tree in range(TREES):
                met[self.order[tree, low[tree, i]:high[tree, i]]] = True
            yield np.flatnonzero(met)


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    vectors = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return table["id"].to_numpy(), vectors.reshape(table.num_rows, -1)


def _distinct(ids: np.ndarray, points: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The distinct vectors, and for each its ids in ascending order."""
    points = np.ascontiguousarray(points + 0.0)  # -0.0 becomes 0.0
    _, first, group = np.unique(points.view(f"V{points.shape[1] * points.itemsize}").ravel(), return_index=True, return_inverse=True)
    order = np.lexsort((ids, group))
    return points[first], np.split(ids[order], np.cumsum(np.bincount(group))[:-1])


def usable(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """(id, vector) of the distinct rows whose vector has a direction: finite, without nulls, not zero."""
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
            .filter(F.col("id").isNotNull() & sound & F.exists("vector", lambda x: x != 0)).distinct())


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, key: str = "vec_id",
            vector: str = "embedding") -> DataFrame:
    """The ``k`` nearest found for each query: query_id, rank (from 1), vec_id, score.

    The score is the cosine in double precision.  Ties go to the smaller id, a
    query never finds its own id, and repeated rows count once.  Vectors that
    are null, zero or not finite take no part.  Vectors are compared with those
    of as many components, in blocks of their own.
    """
    rows = store(usable(vectors, key, vector), "vectors")
    asked = store(usable(queries, key, vector), "query-vectors")
    size, turn = F.size("vector").alias("size"), F.xxhash64("id")
    # One row for each number of components that queries have.
    deal = asked.groupBy(size).agg(F.ceil(F.count("*") / GROUP_QUERIES).alias("groups")).join(
        rows.groupBy(size).agg(F.ceil(F.count("*") / BLOCK_VECTORS).alias("blocks")), "size")
    deal = broadcast_if_small(store(deal, "vector-blocks"))
    every_block, every_group = (F.explode(F.sequence(F.lit(0), F.col(n) - 1)) for n in ("blocks", "groups"))
    index = rows.withColumn("size", size).join(deal, "size").select(
        "id", "vector", "size", F.pmod(turn, F.col("blocks")).alias("block"), every_group.alias("group"))
    visits = asked.withColumn("size", size).join(deal, "size").select(
        "id", "vector", "size", every_block.alias("block"), F.pmod(turn, F.col("groups")).alias("group"))

    def search(index: pa.Table, visits: pa.Table) -> pa.Table:
        found = []
        if index.num_rows and visits.num_rows:
            points, ids = _distinct(*_matrix(index))
            # A vector that only the query itself has is no neighbour.
            only = np.array([x[0] for x in ids])
            shared = np.array([len(x) > 1 for x in ids])
            query_ids, wanted = _matrix(visits)
            lengths = np.sqrt((points * points).sum(1))
            forest = PrefixForest(points / lengths[:, None])
            own = np.sqrt((wanted * wanted).sum(1))
            for i, near in enumerate(forest.candidates(wanted / own[:, None])):
                near = near[shared[near] | (only[near] != query_ids[i])]
                scores = (points[near] * wanted[i]).sum(1) / (lengths[near] * own[i])
                if len(near) > k:
                    top = scores >= np.partition(scores, -k)[-k]
                    near, scores = near[top], scores[top]
                # Of equal vectors the k smallest ids are enough, and one more for the query's own.
                copies = [ids[j][:k + 1] for j in near]
                scores = np.repeat(scores, [len(c) for c in copies])
                near = np.concatenate([*copies, np.zeros(0, np.int64)])
                near, scores = near[near != query_ids[i]], scores[near != query_ids[i]]
                best = np.lexsort((near, -scores))[:k]
                found.append((np.full(len(best), query_ids[i]), near[best], scores[best]))
        columns = [np.concatenate(c) if found else np.zeros(0) for c in (zip(*found) if found else ((), (), ()))]
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))],
                        names=["query_id", "vec_id", "score"])

    local = index.groupBy("size", "block", "group").cogroup(visits.groupBy("size", "block", "group")).applyInArrow(
        search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return local.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
