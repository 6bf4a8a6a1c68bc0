"""Nearest neighbours by inner product over balanced posting lists.

Centroids are fitted on a bounded sample by cutting it in halves, which keeps the lists even. Every
vector is put on the list of its nearest centroid, and one near a boundary on the lists across it
too. A graph over the centroids, held by every task, finds the lists of a vector or query. A query
reads the lists whose centroids are not much farther than the nearest one, and further ones until they
hold enough vectors. Lists and their queries
are cut into blocks, so that one very common vector does not make one very long task.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rillet.plans.stored import stored

FIT_VECTORS = 20_000
LIST_VECTORS = 200
LINKS = 12
BEAM = 48
COPIES = 3
COPY_RATIO = 1.1
LEAST_LISTS = 12
LIST_RATIO = 1.35
BLOCK_ROWS = 4096


class Lists(NamedTuple):
    """Centroids, the links of the graph over them, and the longest vector's length."""

    centroids: np.ndarray
    links: np.ndarray
    longest: float


def lifted(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Vectors with one more component that gives all of them the same length.

    For a query with 0 there, the nearest lifted vector is the one of largest inner product.
    """
    rest = np.maximum(longest**2 - (vectors.astype(np.float64) ** 2).sum(axis=1), 0)
    return np.column_stack([vectors, np.sqrt(rest)]).astype(np.float32)


def distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Distance of points[i] to others[i, j]."""
    return np.sqrt(((others - points[:, None, :]) ** 2).sum(axis=2))


def fit_lists(sample: np.ndarray, lists: int, longest: float) -> Lists:
    """Centroids of equal parts of the sample, cut again and again at the median between two ends.

    Repeats count once: equal centroids would fill the walk over the graph and hide others.
    """
    points = lifted(np.unique(sample, axis=0), longest)
    parts = [np.arange(len(points))]
    while len(parts) < lists and max(map(len, parts)) > 1:
        parts.sort(key=len)
        part = parts.pop()
        own = points[part]
        far = own[distances(own.mean(axis=0, keepdims=True), own[None])[0].argmax()]
        other = own[distances(far[None], own[None])[0].argmax()]
        order = np.argsort(own @ (far - other), kind="stable")
        parts += [part[order[: len(part) // 2]], part[order[len(part) // 2 :]]]
    centroids = np.array([points[p].mean(axis=0) for p in parts])
    apart = ((centroids[:, None] - centroids[None]) ** 2).sum(axis=2) if len(parts) <= 512 else np.array([((centroids - c) ** 2).sum(axis=1) for c in centroids])
    near = np.argsort(apart, axis=1)[:, 1 : LINKS + 1]
    # A few links to anywhere keep the graph in one piece.
    anywhere = np.random.default_rng(0).integers(0, len(parts), (len(parts), 4))
    return Lists(centroids, np.concatenate([near, anywhere], axis=1), longest)


def nearest_lists(points: np.ndarray, lists: Lists) -> tuple[np.ndarray, np.ndarray]:
    """For each point the BEAM nearest centroids that a walk over the graph finds, and distances."""
    width = min(BEAM, len(lists.centroids))
    beam = np.tile(np.linspace(0, len(lists.centroids) - 1, width).astype(int), (len(points), 1))
    away = distances(points, lists.centroids[beam])
    while True:
        order = np.argsort(away, axis=1)
        beam, away = np.take_along_axis(beam, order, 1), np.take_along_axis(away, order, 1)
        more = lists.links[beam[:, :16]].reshape(len(points), -1)
        pool = np.concatenate([beam, more], axis=1)
        far = np.concatenate([away, distances(points, lists.centroids[more])], axis=1)
        by_id = np.argsort(pool, axis=1, kind="stable")
        pool, far = np.take_along_axis(pool, by_id, 1), np.take_along_axis(far, by_id, 1)
        far[:, 1:][pool[:, 1:] == pool[:, :-1]] = np.inf
        best = np.argsort(far, axis=1)[:, :width]
        beam, nearer = np.take_along_axis(pool, best, 1), np.take_along_axis(far, best, 1)
        # Centroids at one distance may change places for ever, so only a smaller distance counts.
        if not (nearer < away).any():
            return beam, nearer
        away = nearer


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, vector) without vectors that are null, empty, zero, or hold null or non-finite values."""
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<float>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))


def matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long vectors as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def further_lists(point: np.ndarray, lists: Lists, held: np.ndarray, least: int) -> np.ndarray:
    """The nearest of all lists that hold `least` vectors together."""
    order = np.argsort(((lists.centroids - point) ** 2).sum(axis=1))
    return order[: int(np.searchsorted(np.cumsum(held[order]), least)) + 1]


def on_lists(rows: DataFrame, lists: Lists, held: np.ndarray | None = None, least: int = 0) -> DataFrame:
    """(vec_id, vector, list, home): the lists that hold each vector, `home` for the first of them.

    With `held`, the number of vectors at home on each list, `rows` are queries and get the lists
    that they read, which hold at least `least` vectors if there are so many.
    """
    queries = held is not None

    def assign(batches):
        for batch in batches:
            for first in range(0, len(batch), 500):
                part = batch.slice(first, 500)
                own = matrix(part.column(1))
                points = np.column_stack([own, np.zeros(len(own), np.float32)]) if queries else lifted(own, lists.longest)
                found, away = nearest_lists(points, lists)
                if queries:
                    taken = away <= LIST_RATIO * away[:, :1]
                    taken[:, :LEAST_LISTS] = True
                    sums = np.cumsum(held[found], axis=1)
                    taken |= sums - held[found] < least
                else:
                    taken = away <= COPY_RATIO * away[:, :1]
                    taken[:, COPIES:] = False
                    taken[:, 0] = True
                row, place = np.nonzero(taken)
                chosen = found[row, place]
                for i in np.flatnonzero(sums[:, -1] < least) if queries else ():
                    more = np.setdiff1d(further_lists(points[i], lists, held, least), found[i])
                    row, chosen, place = np.append(row, np.full(len(more), i)), np.append(chosen, more), np.append(place, np.ones(len(more), int))
                at = pa.array(row)
                columns = [part.column(0).take(at), part.column(1).take(at), pa.array(chosen.astype(np.int32)), pa.array(place == 0)]
                yield pa.RecordBatch.from_arrays(columns, ["vec_id", "vector", "list", "home"])

    return rows.mapInArrow(assign, "vec_id long, vector array<float>, list int, home boolean")


def best_of_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, vec_ids: np.ndarray, count: int):
    """(query_id, vec_id, score) of each query's best vectors, ties to the smaller vec_id."""
    scores = np.zeros((len(queries), len(vectors)))
    # Summed in one fixed order, so that equal vectors get equal scores wherever they lie.
    for q, v in zip(queries.T.astype(np.float64), vectors.T.astype(np.float64)):
        scores += q[:, None] * v[None, :]
    scores[query_ids[:, None] == vec_ids[None, :]] = -np.inf
    edge = -np.partition(-scores, min(count, len(vectors)) - 1, axis=1)[:, min(count, len(vectors)) - 1]
    row, at = np.nonzero((scores >= edge[:, None]) & (scores > -np.inf))
    order = np.lexsort((vec_ids[at], -scores[row, at], row))
    row, at = row[order], at[order]
    kept = np.arange(len(row)) - np.searchsorted(row, row) < count
    return query_ids[row[kept]], vec_ids[at[kept]], scores[row[kept], at[kept]]


def nearest_vectors(vectors: DataFrame, queries: DataFrame, count: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score): the `count` vectors of largest inner product found per query.

    Both tables have vec_id and embedding. A query never finds its own vec_id; ties go to the smaller
    one. Rows that repeat a vec_id count once, with the best score. Vectors that are null, zero, or
    hold null or non-finite values take no part, nor do those whose size is not the most common one.
    """

    def compare(asked: pa.Table, held: pa.Table) -> pa.Table:
        out = [([], [], [])]
        if len(asked) and len(held):
            wanted, own = (matrix(t["vector"].combine_chunks()) for t in (asked, held))
            ids, own_ids = asked["vec_id"].to_numpy(), held["vec_id"].to_numpy()
            out = [best_of_block(wanted[i : i + 256], ids[i : i + 256], own, own_ids, count) for i in range(0, len(ids), 256)]
        columns = [np.concatenate(c) for c in zip(*out)]
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))], ["query_id", "vec_id", "score"])

    rows, asked = usable(vectors), usable(queries)
    total, size, longest = rows.agg(F.count("*"), F.mode(F.size("vector")), F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))).first()
    rows, asked = rows.where(F.size("vector") == (size or 0)), asked.where(F.size("vector") == (size or 0))
    sample = rows.where(F.pmod(F.xxhash64("vec_id"), F.lit(max(total, 1))) < FIT_VECTORS).limit(2 * FIT_VECTORS).select("vector")
    fitted = np.array([r["vector"] for r in sample.collect()], np.float32).reshape(-1, size or 1)
    if not len(fitted):
        return asked.select(F.col("vec_id").alias("query_id"), F.lit(0).alias("rank"), "vec_id", F.lit(0.0).alias("score")).limit(0)
    lists = fit_lists(fitted, min(total // LIST_VECTORS + 1, FIT_VECTORS // 16), float(np.sqrt(longest)))
    postings = stored(on_lists(rows, lists), "postings")
    held = np.zeros(len(lists.centroids), np.int64)
    for r in postings.where("home").groupBy("list").agg(F.count_distinct("vec_id").alias("vectors")).collect():
        held[r["list"]] = r["vectors"]
    # One more than asked for, as a query does not count its own vector.
    probes = stored(on_lists(asked, lists, held, count + 1), "probes")

    def blocks(frame: DataFrame, name: str) -> DataFrame:
        return frame.groupBy("list").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias(name))

    # One row per list, so at most FIT_VECTORS / 16.
    sizes = F.broadcast(blocks(postings, "held_blocks").join(blocks(probes, "asked_blocks"), "list"))

    def cells(frame: DataFrame, own: str, other: str) -> DataFrame:
        spread = frame.join(sizes, "list").withColumn(own, F.pmod(F.xxhash64("vec_id"), F.col(f"{own}_blocks")))
        return spread.withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"{other}_blocks") - 1))).select("list", "held", "asked", "vec_id", "vector")

    cell = ["list", "held", "asked"]
    found = cells(probes, "asked", "held").groupBy(*cell).cogroup(cells(postings, "held", "asked").groupBy(*cell)).applyInArrow(compare, "query_id long, vec_id long, score double")
    once = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return once.withColumn("rank", rank).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
