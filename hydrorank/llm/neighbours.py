"""Approximate nearest neighbours by largest inner product with a hash-prefix forest.

Vectors are dealt into shards of bounded size.  In each shard, every tree gives
each vector a string of bits, one for the side of each random hyperplane, and
keeps the strings sorted, so that vectors which share a prefix stand together.
A query descends each tree to its longest matching prefix; then all trees ascend
together, a bit at a time, until enough candidates share a prefix with it in
some tree.  Candidates are compared by their exact inner product.

Close vectors share long prefixes.  Where neighbours are only a little closer
than other vectors, as in nearly uniform embeddings, a large share of candidates
is needed to find them; ``CANDIDATE_SHARE`` is set for these.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

TREES = 64
PREFIX_BITS = 16
CANDIDATE_SHARE = 0.55
SHARD_ROWS = 8192
QUERIES_AT_ONCE = 16384   # sent to all shards together: at 64 dimensions, 4 MB
SEED = 11


class PrefixForest:
    """Sorted hash strings of some vectors, one list for each tree."""

    def __init__(self, vectors: np.ndarray, trees: int = TREES):
        self.planes = np.random.default_rng(SEED).normal(size=(trees, vectors.shape[1], PREFIX_BITS)).astype(np.float32)
        self.size = len(vectors)
        strings = self._strings(vectors)
        self.order = np.argsort(strings, axis=1, kind="stable").astype(np.int32)
        self.sorted = np.take_along_axis(strings, self.order, axis=1)

    def _strings(self, vectors: np.ndarray) -> np.ndarray:
        """The bits of each vector in each tree as a number, first bit highest: tree x vector."""
        places = 1 << np.arange(PREFIX_BITS)[::-1]
        return np.stack([(vectors @ planes > 0) @ places for planes in self.planes])

    def candidates(self, queries: np.ndarray, least: int):
        """For each query, the positions that share the longest prefixes with it: ``least`` of them or more."""
        strings = self._strings(queries)
        levels = []  # for each prefix length: first and last position in each tree, tree x query
        for free in range(PREFIX_BITS + 1):
            low = strings >> free << free
            levels.append(tuple(np.stack([np.searchsorted(own, key) for own, key in zip(self.sorted, bound)])
                                for bound in (low, low + (1 << free))))
        for number in range(len(queries)):
            for low, high in levels:
                first, last = low[:, number], high[:, number]
                if (last - first).sum() < min(least, self.size):
                    continue
                found = np.zeros(self.size, bool)
                for order, a, b in zip(self.order, first.tolist(), last.tolist()):
                    found[order[a:b]] = True
                if np.count_nonzero(found) >= min(least, self.size):
                    break
            yield np.flatnonzero(found)


def _usable(vector: str) -> Column:
    """No null or non-finite component, and not all zero."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.col(vector).isNotNull() & ~odd & F.exists(vector, lambda x: x != 0)


def nearest(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The ``k`` nearest found for each query: query_id, rank (from 1), vec_id, score.

    ``vectors(vec_id, embedding)`` holds queries (``is_query``, a condition on
    vec_id) and candidates, which are all rows but the query's own.  Score is the
    inner product in double precision; ties go to the smaller vec_id.  Null ids
    and unusable vectors take no part, nor do vectors of another length than the
    query's.  Of rows with the same vec_id, the smallest vector counts.
    """
    rows = vectors.where(F.col("vec_id").isNotNull()).where(_usable("embedding")) \
        .select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    total, asked = rows.select(F.count("*"), F.count_if(is_query)).first()
    shards, blocks = -(-total // SHARD_ROWS) or 1, -(-asked // QUERIES_AT_ONCE)
    dealt = rows.select("vec_id", "embedding", F.size("embedding").alias("length"),
                        F.pmod(F.xxhash64("vec_id"), F.lit(shards)).alias("shard"))
    found = None
    for block in range(blocks):
        wanted = rows.where(is_query).where(F.pmod(F.hash("vec_id"), F.lit(blocks)) == block)
        queries: dict[int, dict[int, tuple]] = {}
        for r in wanted.groupBy("vec_id").agg(F.min("embedding").alias("embedding")).collect():
            queries.setdefault(len(r.embedding), {})[r.vec_id] = r.embedding
        part = dealt.groupBy("shard", "length").applyInPandas(
            _search({n: (np.array(list(q)), np.array(list(q.values()), np.float32)) for n, q in queries.items()}, k),
            "query_id long, vec_id long, score double")
        found = part if found is None else found.unionByName(part)
    if found is None:
        found = rows.select(F.col("vec_id").alias("query_id"), "vec_id", F.lit(0.0).alias("score")).limit(0)
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _search(queries: dict, k: int):
    """A function that finds the best ``k`` in one shard for every query of the shard's vector length."""

    def run(key, frame):
        import pandas as pd
        ids, asked = queries.get(int(key[1]), (np.zeros(0, np.int64), np.zeros((0, 1), np.float32)))
        frame = frame.assign(order=frame["embedding"].map(tuple)).sort_values(["vec_id", "order"]).drop_duplicates("vec_id")
        own, vectors = frame["vec_id"].to_numpy(), np.stack(frame["embedding"].to_numpy()).astype(np.float32)
        out = []
        if len(ids):
            forest = PrefixForest(vectors)
            least = max(4 * k, int(np.ceil(CANDIDATE_SHARE * len(own))))
            for query_id, query, near in zip(ids.tolist(), asked, forest.candidates(asked, least)):
                near = near[own[near] != query_id]
                if len(near) > 3 * k:  # rough products first, exact ones for the best
                    near = near[np.argpartition(-(vectors[near] @ query), 3 * k)[:3 * k]]
                exact = vectors[near].astype(float) @ query.astype(float)
                top = np.lexsort((own[near], -exact))[:k]
                out.append(pd.DataFrame({"query_id": query_id, "vec_id": own[near[top]], "score": exact[top]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    return run
