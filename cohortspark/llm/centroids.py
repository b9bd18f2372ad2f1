"""Exact k-means of integer vectors, with bounds that spare most distance computations.

Every vector keeps its cluster and a lower bound of its distance to all other centroids. When centroids
move, that bound must be loosened. Instead of the full drift, it loses only what the move can bring to
any point of the vector's cluster: that cluster lies in a sphere, and a centroid that moves from a to b comes nearer to
a point x by |b - a| cos(angle) at most, with the angle at the midpoint of a and b between x and the
direction of the move. The smallest such angle over the sphere follows from plane geometry. Vectors whose
own centroid is not certainly the nearest are compared with all centroids, in whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.session import scratch_folder, ship_package

LARGEST = 1 << 27  # components beyond this could overflow a squared distance
EXACT = 1 << 22  # up to this, products of whole numbers are exact in double precision
SLACK = 1e-9  # relative room for rounding in the bounds
AT_ONCE = 8192  # vectors compared with all centroids at a time
STATE = "id long, v array<int>, cluster int, distance long, low double, centroid int, n long, sums array<decimal(38,0)>, radius long, scanned long"


def loosening(old: np.ndarray, new: np.ndarray, radii: np.ndarray) -> np.ndarray:
    """For each cluster, by how much the distance of its vectors to any other centroid can have shrunk.

    ``radii`` are the largest distances of the clusters' vectors to the centroids in ``old``.
    """
    old, new = old.astype(float), new.astype(float)
    move = new - old
    drift = np.sqrt((move**2).sum(1))
    way = old[:, None] - (old + new)[None] / 2  # [cluster, moved centroid]: from the midpoint of the move
    far = np.sqrt((way**2).sum(2))
    with np.errstate(divide="ignore", invalid="ignore"):
        middle = np.arccos(np.clip((way * move).sum(2) / (far * drift), -1, 1))
        spread = np.arcsin(np.clip(radii[:, None] * (1 + SLACK) / far, 0, 1))
    least = np.where(far > radii[:, None], np.maximum(middle - spread, 0), 0)
    nearer = np.where(drift > 0, drift * np.clip(np.cos(least) + SLACK, 0, 1), 0)
    np.fill_diagonal(nearer, 0)
    return nearer.max(1, initial=0)


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances of whole-number vectors to all centroids."""
    if max(np.abs(vectors).max(initial=0), np.abs(centroids).max(initial=0)) < EXACT and vectors.shape[1] <= 128:
        a, b = vectors.astype(float), centroids.astype(float)
        return ((a**2).sum(1)[:, None] - 2 * (a @ b.T) + (b**2).sum(1)).astype(np.int64)
    return np.stack([((vectors - c) ** 2).sum(1) for c in centroids], axis=1)


def assign(vectors: np.ndarray, cluster: np.ndarray, low: np.ndarray, centroids: np.ndarray, loose: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Nearest centroid, squared distance and new lower bound of every vector; and how many were compared with all.

    ``cluster`` is -1 for vectors that have none yet. Ties go to the smaller number.
    """
    cluster, known = cluster.copy(), cluster >= 0
    low = np.where(known, (low - loose[cluster]) * (1 - SLACK), -1.0)
    distance = ((vectors - centroids[cluster]) ** 2).sum(1)
    unsure = np.flatnonzero(~known | (np.sqrt(distance) * (1 + SLACK) >= low))
    for some in np.split(unsure, range(AT_ONCE, len(unsure), AT_ONCE)):
        all_ = squared_distances(vectors[some], centroids)
        cluster[some] = nearest = all_.argmin(1)
        distance[some] = all_[np.arange(len(some)), nearest]
        if all_.shape[1] > 1:
            all_[np.arange(len(some)), nearest] = np.iinfo(np.int64).max
            low[some] = np.sqrt(all_.min(1))
        else:
            low[some] = np.inf
    return cluster, distance, low, len(unsure)


def _pass(state: DataFrame, centroids: np.ndarray, loose: np.ndarray) -> DataFrame:
    """Assigns all vectors; each task adds a row for every cluster with its count, sums and radius."""
    k, size = centroids.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums, inertia, radius, scanned = np.zeros(k, np.int64), np.zeros((k, size), object), [0] * k, np.zeros(k, np.int64), 0
        nothing = lambda rows: {f: pa.nulls(rows, t) for f, t in zip(("centroid", "n", "sums", "radius", "scanned"), (
            pa.int32(), pa.int64(), pa.list_(pa.decimal128(38)), pa.int64(), pa.int64()))}
        for batch in batches:
            vectors = batch.column("v").flatten().to_numpy().astype(np.int64).reshape(-1, size)
            cluster, distance, low, compared = assign(
                vectors, batch.column("cluster").to_numpy(), batch.column("low").to_numpy(), centroids, loose)
            scanned += compared
            order = np.argsort(cluster, kind="stable")
            starts = np.flatnonzero(np.diff(cluster[order], prepend=-1))
            own = cluster[order[starts]]
            n += np.bincount(cluster, minlength=k)
            sums[own] += np.add.reduceat(vectors[order], starts, axis=0).astype(object) if len(own) else 0
            np.maximum.at(radius, cluster, distance)
            for c, rows in zip(own.tolist(), np.split(distance[order], starts[1:])):
                inertia[c] += sum(map(int, rows)) if int(rows.max()) * len(rows) >> 62 else int(rows.sum())
            yield pa.record_batch({"id": batch.column("id"), "v": batch.column("v"), "cluster": pa.array(cluster, pa.int32()),
                                   "distance": distance, "low": low} | nothing(len(cluster)))
        held = np.flatnonzero(n)
        own = {f: pa.nulls(len(held), t) for f, t in zip(("id", "v", "cluster", "low"), (pa.int64(), pa.list_(pa.int32()), pa.int32(), pa.float64()))}
        yield pa.record_batch({"id": own["id"], "v": own["v"], "cluster": own["cluster"], "distance": pa.nulls(len(held), pa.int64()), "low": own["low"],
                               "centroid": pa.array(held, pa.int32()), "n": n[held],
                               "sums": pa.array([[*map(Decimal, s), Decimal(inertia[c])] for c, s in zip(held, sums[held].tolist())], pa.list_(pa.decimal128(38))),
                               "radius": radius[held], "scanned": np.where(held == held[:1], scanned, 0)})

    return state.mapInArrow(run, STATE)


def cluster_vectors(vectors: DataFrame, k: int = 40, rounds: int = 5, size: int = 64, scale: int = 256, seed: int = 2,
                    id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(id, cluster, distance, cluster_inertia, inertia, centroid) of every sound vector after ``rounds`` moves.

    Components x become floor(scale * x). Vectors of another length than ``size``, with null or non-finite
    components, or with one beyond 2**27 after scaling, are left out. The first centroids are the vectors with the
    smallest SHA-256 of ``seed:id``; fewer than k vectors make fewer clusters. Each round assigns every vector to its
    nearest centroid (squared distance; ties to the smaller number) and moves the centroids to the floor of the means;
    an empty cluster keeps its centroid. ``distance`` is squared and ``inertia`` its sum. Repeated rows all count. Rows
    without an id are clustered but start no centroid. Each round is written to the shared checkpoint folder.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    parts = F.transform(F.col(vector_col).cast("array<double>"), lambda x: F.floor(x * scale))
    sound = F.forall(F.col(vector_col).cast("array<double>"), lambda x: F.coalesce(F.abs(x) * scale < LARGEST, F.lit(False)))
    rows = vectors.where((F.size(vector_col) == size) & sound).select(F.col(id_col).cast("long").alias("id"), parts.cast("array<int>").alias("v"))
    named = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = rows.where("id is not null").orderBy(named, "id", "v").limit(k).select("v").collect()
    centroids = np.array([r.v for r in first], np.int64).reshape(len(first), size)
    state = rows.select("id", "v", F.lit(-1).alias("cluster"), F.lit(0.0).cast("double").alias("low"))
    loose, folder = np.zeros(len(first)), scratch_folder(spark, "centroids")
    for turn in range(rounds + 1 if len(first) else 0):
        # rows about clusters lie apart from the vectors, so that reading them reads nothing else
        _pass(state, centroids, loose).withColumn("about", F.when(F.col("centroid").isNull(), "vector").otherwise("cluster")).write.partitionBy("about").parquet(f"{folder}/{turn}")
        written = spark.read.schema(f"{STATE}, about string").parquet(f"{folder}/{turn}")
        state = written.where("about = 'vector'")
        totals = (written.where("about = 'cluster'").select("centroid", "n", "radius", F.posexplode("sums").alias("at", "part"))
                  .groupBy("centroid", "at").agg(F.sum("part").alias("part"), F.sum("n").alias("n"), F.max("radius").alias("radius")).collect())
        if turn < rounds:
            moved, radii = centroids.copy(), np.zeros(len(centroids))
            for r in totals:
                radii[r.centroid] = r.radius**0.5
                if r["at"] < size:
                    moved[r.centroid, r["at"]] = int(r.part) // r.n
            loose, centroids = loosening(centroids, moved, radii), moved
    inertia = {r.centroid: int(r.part) for r in totals if r["at"] == size} if len(first) else {}
    about = spark.createDataFrame([(c, inertia.get(c, 0), sum(inertia.values()), v) for c, v in enumerate(centroids.tolist())],
                                  "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    if not len(first):
        state = state.withColumn("distance", F.lit(0).cast("long"))
    return state.select("id", "cluster", "distance").join(F.broadcast(about), "cluster").select(
        F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid")
