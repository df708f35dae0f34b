"""Centroid clustering of vectors in exact integer arithmetic.

Each round assigns every vector to its nearest centroid and moves the centroids
to the means of their vectors.  Most vectors keep their centroid from round to
round, so each stores two numbers from its last full evaluation: the distance to
its own centroid and to the next nearest one.  A centroid lies at most as far
from where it was then as the norm of its total displacement since, which is
never more than the sum of its steps and often far less.  The history of the
centroids gives these norms; only vectors whose loosened bounds no longer prove
their centroid the nearest are compared with all centroids again, exactly.

The centroids and their history stay on the driver (clusters x dims x rounds
numbers), the vectors and their bounds in one table a round.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caudal.llm.steps import prepared, stored

STATE = ("vec_id long, x array<int>, cluster int, before int, own double, other double, seen int, distance long")
# Squared distances between vectors below this limit fit 64 bits for up to 2**8 components.
LIMIT = 2**26
# Relative slack for rounding in distances and displacements; it only causes rescans.
SLACK = 1e-9


class Displacements(NamedTuple):
    """How far centroids lie from where they were at the end of earlier evaluations.

    ``own[s, c]``: centroid ``c`` since evaluation ``s``; ``others[s, c]``: the
    largest value among all centroids but ``c``.
    """

    own: np.ndarray
    others: np.ndarray


def centroid_clusters(vectors: DataFrame, clusters: int = 40, rounds: int = 5, dims: int = 64,
                      scale: int = 256, seed: int = 2) -> DataFrame:
    """Cluster ``vectors(vec_id, embedding)``: one row for each vector that can be used.

    A vector is used if it has ``dims`` components, none null or non-finite;
    component ``x`` counts as the integer ``floor(scale * x)``.  The first centroids
    are the ``clusters`` vectors with the smallest SHA-256 of ``<seed>:<vec_id>``
    (fewer if there are fewer vectors).  After each of ``rounds`` assignments, a
    centroid becomes the floor of its vectors' exact mean; one without vectors
    stays.  Ties go to the centroid with the smaller number.

    Returns vec_id, cluster, distance (squared, to the final centroid),
    cluster_inertia and inertia (distances summed over the cluster and over all),
    and centroid_sha256 (of the centroid's components, joined by commas).

    Repeated rows are clustered one by one; a null vec_id counts as empty text in
    the hash; other columns are ignored; no usable vectors give no rows.
    Components of 2**26 and more after scaling raise an error, as their distances
    would not fit.
    """
    spark = prepared(vectors.sparkSession)
    usable = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("x")).where(
        (F.size("x") == dims)
        & F.forall("x", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = usable.orderBy(order, "vec_id", "x").limit(clusters).collect()
    if not first:
        return spark.createDataFrame([], "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string")

    history = [_scaled(np.array([r.x for r in first]), scale)]
    sums, counts = np.zeros(history[0].shape, object), np.zeros(len(first), object)
    state = usable
    for _ in range(rounds):
        state = stored(_assign(state, history, scale), "vector_bounds")
        for r in _changes(state, dims).collect():
            sums[r.cluster] += np.array(r.sums, object)
            counts[r.cluster] += r.n
        moved = history[-1].copy()
        for c in np.flatnonzero(counts):
            moved[c] = sums[c] // counts[c]
        history.append(moved)
    final = stored(_assign(state, history, scale, last=True), "clusters").select("vec_id", "cluster", "distance")

    inertia = {r.cluster: int(r.total) for r in final.groupBy("cluster").agg(
        F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    total = sum(inertia.values())
    digests = [(c, inertia[c], total, hashlib.sha256(",".join(map(str, history[-1][c])).encode()).hexdigest()) for c in inertia]
    per_cluster = spark.createDataFrame(digests, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return final.join(F.broadcast(per_cluster), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def displacements(history: list[np.ndarray]) -> Displacements:
    """Norms of the total displacement of every centroid since each earlier evaluation."""
    now = history[-1].astype(float)
    own = np.stack([np.sqrt(((now - then) ** 2).sum(axis=1)) for then in history])
    others = np.zeros_like(own)
    if own.shape[1] > 1:
        top = np.argmax(own, axis=1)
        rows = np.arange(len(own))
        second = own.copy()
        second[rows, top] = -1
        others[:] = own[rows, top][:, None]
        others[rows, top] = second.max(axis=1)
    return Displacements(own, others)


def squared_distances(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances of integer vectors to all centroids."""
    largest = max(int(np.abs(x).max(initial=0)), int(np.abs(centroids).max(initial=0)), 1)
    # Floating-point products are exact, and much faster, while all sums stay below 2**53.
    kind = float if 4 * x.shape[1] * largest**2 < 2**53 else np.int64
    a, b = x.astype(kind), centroids.astype(kind)
    return ((a * a).sum(axis=1)[:, None] - 2 * (a @ b.T) + (b * b).sum(axis=1)).astype(np.int64)


def reassign(x: np.ndarray, cluster: np.ndarray, own: np.ndarray, other: np.ndarray, seen: np.ndarray,
             centroids: np.ndarray, moves: Displacements) -> tuple[np.ndarray, ...]:
    """Nearest centroids of ``x``, from the bounds stored at evaluation ``seen``; returns the new
    cluster, own, other and seen, and which rows were compared with all centroids."""
    now = len(moves.own) - 1
    upper = own + moves.own[seen, cluster]
    lower = other - moves.others[seen, cluster]
    doubtful = np.flatnonzero(lower <= upper + SLACK * (1 + upper + other))
    # The exact distance to the own centroid settles some of them without the others.
    near = np.sqrt(((x[doubtful] - centroids[cluster[doubtful]]) ** 2).sum(axis=1).astype(float))
    scan = doubtful[lower[doubtful] <= near + SLACK * (1 + near + other[doubtful])]
    cluster, own, other, seen = cluster.copy(), own.copy(), other.copy(), seen.copy()
    cluster[scan], own[scan], other[scan] = nearest(x[scan], centroids)
    seen[scan] = now
    return cluster, own, other, seen, scan


def nearest(x: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nearest centroid (the first of equals), its distance, and that of the next nearest."""
    d = squared_distances(x, centroids)
    rows = np.arange(len(x))
    best = np.argmin(d, axis=1)
    own = np.sqrt(d[rows, best].astype(float))
    if d.shape[1] == 1:
        return best, own, np.full(len(x), np.inf)
    d[rows, best] = np.iinfo(np.int64).max
    return best, own, np.sqrt(d.min(axis=1).astype(float))


def _scaled(x: np.ndarray, scale: int) -> np.ndarray:
    x = np.floor(x * scale)
    if np.abs(x).max(initial=0) >= LIMIT:
        raise ValueError(f"a vector has components of {LIMIT / scale} or more; scale the vectors down")
    return x.astype(np.int64)


def _assign(state: DataFrame, history: list[np.ndarray], scale: int, last: bool = False) -> DataFrame:
    """The next table of vectors and bounds; with ``last``, distances to the centroids are exact."""
    centroids, moves = history[-1], displacements(history)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
            if batch.num_columns == 2:
                x = _scaled(x, scale)
                before = np.full(len(x), -1)
                cluster, own, other = nearest(x, centroids)
                seen = np.full(len(x), len(history) - 1)
            else:
                x = x.astype(np.int64)
                before, own, other, seen = (batch.column(c).to_numpy() for c in ("cluster", "own", "other", "seen"))
                cluster, own, other, seen, _ = reassign(x, before, own, other, seen, centroids, moves)
            distance = ((x - centroids[cluster]) ** 2).sum(axis=1) if last else np.zeros(len(x), np.int64)
            offsets = np.arange(0, x.size + 1, x.shape[1], dtype=np.int32)
            yield pa.record_batch({
                "vec_id": batch.column("vec_id"),
                "x": pa.ListArray.from_arrays(pa.array(offsets), pa.array(x.ravel().astype(np.int32))),
                "cluster": cluster.astype(np.int32), "before": before.astype(np.int32), "own": own, "other": other,
                "seen": seen.astype(np.int32), "distance": distance})

    columns = ["vec_id", "x"] + [c for c in ("cluster", "own", "other", "seen") if c in state.columns]
    return state.select(*columns).mapInArrow(run, STATE)


def _changes(state: DataFrame, dims: int) -> DataFrame:
    """What to add to each cluster's sum and count: only vectors that changed their cluster matter."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            x = batch.column("x").flatten().to_numpy().reshape(batch.num_rows, -1).astype(np.int64)
            for name, sign in (("cluster", 1), ("before", -1)):
                at = batch.column(name).to_numpy()
                for c in np.unique(at[at >= 0]):
                    rows = x[at == c]
                    sums[c] = sums.get(c, 0) + sign * np.append(rows.sum(axis=0), len(rows))
        if sums:
            yield pa.record_batch({"cluster": pa.array(list(sums), pa.int32()), "parts": pa.array([s.tolist() for s in sums.values()], pa.list_(pa.int64()))})

    parts = (state.where("cluster <> before").select("x", "cluster", "before")
             .mapInArrow(run, "cluster int, parts array<long>"))
    return parts.groupBy("cluster").agg(F.sum(F.col("parts")[dims]).alias("n"), F.array(
        *[F.sum(F.col("parts")[i]) for i in range(dims)]).alias("sums"))
