"""Exact top-k inner-product search with an impact-ordered, score-at-a-time index.

Queries and candidates are dealt in blocks, so that each task holds a bounded part of both. Within
a block every dimension's components are quantised into levels, and the candidates of one level
are one posting segment. A query takes the segments by descending impact and adds their upper
bounds. It stops only when no candidate outside a small set can still reach the k-th best exact
score found so far, or when no segment can add to a score; that set is then scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortspark.session import num_partitions, ship_package

QUERY_BLOCK, CANDIDATE_BLOCK = 512, 4096
LEVEL = 16  # width of a quantised impact level
WAVE = 5  # each wave of segments goes down to this part of the impact
FEW = 256  # candidates worth exact scoring at once


class ImpactIndex:
    """Posting segments (dimension, level) of a block of integer vectors."""

    def __init__(self, vectors: np.ndarray) -> None:
        self.vectors = vectors.astype(np.float64)
        code = vectors // LEVEL
        code += np.arange(vectors.shape[1]) * (span := int(code.max()) - int(code.min()) + 1) - int(code.min())
        names, place = np.unique(code, return_inverse=True)
        place = place.reshape(vectors.shape)
        self.dims = names // span
        self.first = np.flatnonzero(np.diff(self.dims, prepend=-1))  # of each dimension's segments
        self.low, self.high = np.full(len(names), np.inf), np.full(len(names), -np.inf)
        np.minimum.at(self.low, place, self.vectors)
        np.maximum.at(self.high, place, self.vectors)
        # sums stay exact in single precision while they are below 2**24
        small = np.abs(self.vectors).max() ** 2 * vectors.shape[1] * 2 < 1 << 24
        self.postings = np.zeros((len(names), len(vectors)), np.float32 if small else np.float64)
        self.postings[place, np.arange(len(vectors))[:, None]] = 1

    def search(self, queries: np.ndarray, k: int, own: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each query the positions and exact scores of all that may be among its k best.

        ``own`` marks (query, candidate) pairs that don't count. Segments are taken in waves, each
        down to a ``WAVE``-th of the impact of the one before, by all queries without a proof at once.
        """
        queries = queries.astype(np.float64)
        weight = queries[:, self.dims]
        impact = np.maximum(weight * self.low, weight * self.high)
        floor = np.minimum.reduceat(impact, self.first, axis=1)  # what a dimension adds at least to every bound
        gain = (impact - floor[:, self.dims]).astype(self.postings.dtype)
        bound = np.repeat(floor.sum(1, keepdims=True), len(self.vectors), 1).astype(self.postings.dtype)
        bound[own] = -np.inf
        open_, answers = np.arange(len(queries)), {}
        most = float(gain.max(initial=0))
        while len(open_):
            wave = gain[open_] * (gain[open_] > most / WAVE if most >= 1 else True)
            gain[open_] -= wave
            bound[open_] += wave @ self.postings
            left = np.maximum.reduceat(gain[open_], self.first, axis=1).sum(1)  # what the rest can add to a candidate
            few = min(4 * k, bound.shape[1])
            near = np.argpartition(-bound[open_], few - 1, axis=1)[:, :few]
            scores = np.einsum("qnd,qd->qn", self.vectors[near], queries[open_])
            scores[np.take_along_axis(own[open_], near, 1)] = -np.inf
            best = np.sort(scores, axis=1)[:, -k] if few >= k else np.full(len(open_), -np.inf)
            possible = (bound[open_] + left[:, None] >= best[:, None]) & ~own[open_]
            proven = (possible.sum(1) <= max(FEW, 4 * k)) | (most < 1)
            for row in np.flatnonzero(proven).tolist():
                found = np.flatnonzero(possible[row])
                answers[int(open_[row])] = found, (self.vectors[found] @ queries[open_[row]]).astype(np.int64)
            open_, most = open_[~proven], most / WAVE
        return (answers[q] for q in range(len(queries)))


def exact_top_k(vectors: DataFrame, is_query: str, k: int = 5, scale: int = 256, id_col: str = "vec_id",
                vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, id, score): the k rows with the highest inner product for each query.

    Components x become floor(scale * x). ``is_query`` is an SQL condition on ``id``. A query never finds
    a row with its own id; ties go to the smaller id. Repeated rows count once. Vectors that are
    null, empty, or hold null or non-finite components take no part, nor do rows without an id.
    All vectors must have one length, and
    scores must stay below 2**53. With fewer than k others all are returned.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    parts = F.col(vector_col).cast("array<double>")
    sound = F.forall(parts, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & (F.size(parts) > 0)
    rows = (vectors.where(F.col(id_col).isNotNull() & sound)
            .select(F.col(id_col).cast("long").alias("id"), F.transform(parts, lambda x: F.floor(x * scale)).alias("v")).distinct())
    queries = rows.where(is_query)
    blocks = rows.agg(F.count(F.lit(1)), F.count(F.when(F.expr(is_query), 1))).first()
    n_candidate, n_query = (max(1, -(-n // size)) for n, size in zip(blocks, (CANDIDATE_BLOCK, QUERY_BLOCK)))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = (rows.select("id", "v", F.lit(False).alias("asks"), every(n_query).alias("q"), F.pmod(F.xxhash64("id"), F.lit(n_candidate)).alias("c"))
             .union(queries.select("id", "v", F.lit(True), F.pmod(F.xxhash64("id", F.lit(1)), F.lit(n_query)), every(n_candidate))))
    dealt = dealt.repartition(num_partitions(spark), "q", "c").sortWithinPartitions("q", "c", "asks", "id")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, held = None, []
        for batch in batches:
            ids, asks, q, c = (batch.column(n).to_numpy(zero_copy_only=False) for n in ("id", "asks", "q", "c"))
            v = batch.column("v").flatten().to_numpy().reshape(len(ids), -1)
            cuts = np.flatnonzero((np.diff(q) != 0) | (np.diff(c) != 0)) + 1
            for own in np.split(np.arange(len(ids)), cuts):
                if len(own):
                    if cell != (q[own[0]], c[own[0]]):
                        yield from found(held)
                        cell, held = (q[own[0]], c[own[0]]), []
                    held.append((ids[own], asks[own], v[own]))
        yield from found(held)

    def found(held: list) -> Iterator[pa.RecordBatch]:
        if not held:
            return
        ids, asks, v = (np.concatenate(x) for x in zip(*held))
        names, wanted = ids[~asks], np.flatnonzero(asks)
        if not len(names) or not len(wanted):
            return
        index, out = ImpactIndex(v[~asks]), []
        for row, (at, scores) in zip(wanted.tolist(), index.search(v[wanted], k, ids[wanted, None] == names)):
            best = np.lexsort((names[at], -scores))[:k]
            out.append((np.full(len(best), ids[row]), names[at][best], scores[best]))
        yield pa.record_batch([pa.array(np.concatenate(x), pa.int64()) for x in zip(*out)], ["query_id", "id", "score"])

    hits = dealt.mapInArrow(search, "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))
