"""Exact search for the vectors with the highest inner products.

Distances from every vector to a few pivots are computed once. By the triangle
inequality they bound the distance of a query and a candidate from below, and so
their inner product from above. Candidates with the highest bounds are compared
first; once enough of them are known, all whose bound is below the worst of these
are out without a comparison. Queries and candidates meet in blocks.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linktrail.llm.arrow import prepare_workers

PIVOTS = 16
BLOCK_ROWS = 1 << 16
QUERY_ROWS = 256  # queries whose bounds are held at once


def quantised(column: pa.ChunkedArray, scale: float) -> np.ndarray:
    """A column of equally long vectors as a matrix of whole numbers."""
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(flat * scale).reshape(len(column), -1)


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    square = (a * a).sum(1)[:, None] + (b * b).sum(1)[None, :] - 2 * (a @ b.T)
    return np.sqrt(np.maximum(square, 0))


def best_in_block(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, pivots: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best candidates of each query in one block: query ids, candidate ids, scores.

    Equal scores go to the smaller id; a query's own row is left out.
    """
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    norms, reach = (vectors * vectors).sum(1), distances(vectors, pivots)
    out = []
    for at in range(0, len(queries), QUERY_ROWS):
        part, part_ids = queries[at : at + QUERY_ROWS], query_ids[at : at + QUERY_ROWS]
        own = np.minimum(np.searchsorted(ids, part_ids), len(ids) - 1)
        rows = np.flatnonzero(ids[own] == part_ids)
        gap = np.zeros((len(part), len(ids)))
        for from_query, from_vector in zip(distances(part, pivots).T, reach.T):
            np.maximum(gap, np.abs(from_query[:, None] - from_vector[None, :]), out=gap)
        # Half a unit covers the rounding of the square roots; scores are whole numbers.
        bound = ((part * part).sum(1)[:, None] + norms[None, :] - gap * gap) / 2 + 0.5
        bound[rows, own[rows]] = -np.inf
        first = min(len(ids), 4 * k)
        near = np.argpartition(-bound, first - 1, axis=1)[:, :first]
        scores = np.einsum("qd,qcd->qc", part, vectors[near])
        scores[np.isneginf(np.take_along_axis(bound, near, 1))] = -np.inf
        worst = np.sort(scores, axis=1)[:, max(0, first - k)]
        alive = (bound >= worst[:, None]) & ~np.isneginf(bound)
        kept = np.flatnonzero(alive.any(0))
        exact = np.where(alive[:, kept], part @ vectors[kept].T, -np.inf)
        take = min(k, len(kept))
        # Rank by score, then by place, which follows the id.
        level = np.partition(exact, len(kept) - take, axis=1)[:, len(kept) - take, None] if take else exact
        q, c = np.nonzero((exact >= level) & np.isfinite(exact))
        rank = np.lexsort((c, -exact[q, c], q))
        q, c = q[rank], c[rank]
        place = np.arange(len(q)) - np.searchsorted(q, q)
        q, c = q[place < k], c[place < k]
        out.append((part_ids[q], ids[kept[c]], exact[q, c].astype(np.int64)))
    return tuple(np.concatenate(column) for column in zip(*out))


def top_products(vectors: DataFrame, is_query, k: int = 20, scale: float = 64.0) -> DataFrame:
    """The ``k`` rows with the highest inner products for each query: ``query_id, rank, vec_id, score``.

    ``vectors`` has ``vec_id`` and ``embedding``; the condition ``is_query`` picks
    the queries. Components are multiplied by ``scale`` and rounded down first. Ties
    go to the smaller vec_id, and a query never finds itself. Rows with a null id, a
    null vector, or null or non-finite components take no part; of repeated ids the
    smallest vector counts. Only vectors of equal length are compared.
    """
    spark = vectors.sparkSession
    prepare_workers(spark)
    broken = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    clean = (
        vectors.select("vec_id", "embedding")
        .where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & ~broken & (F.size("embedding") > 0))
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
        .withColumn("length", F.size("embedding"))
    )
    wanted = clean.where(is_query)
    n, n_queries = clean.count(), wanted.count()
    blocks = max(math.ceil(n / BLOCK_ROWS), 2 * spark.sparkContext.defaultParallelism)
    query_blocks = max(1, math.ceil(n_queries / BLOCK_ROWS))
    chosen = clean.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).select("embedding").collect()
    pivot_rows = [[float(x) for x in r["embedding"]] for r in chosen]

    def block(of: int, salt: int):
        return F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.lit(of)).cast("int")

    def every(of: int):
        return F.explode(F.sequence(F.lit(0), F.lit(of - 1)))

    candidates = clean.withColumn("block", block(blocks, 1)).withColumn("query_block", every(query_blocks))
    queries = wanted.withColumn("query_block", block(query_blocks, 2)).withColumn("block", every(blocks))

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        names = ["query_id", "vec_id", "score"]
        if not len(left) or not len(right):
            return pa.table([pa.array([], pa.int64())] * 3, names=names)
        q, x = quantised(left["embedding"], scale), quantised(right["embedding"], scale)
        fitting = [p for p in pivot_rows if len(p) == x.shape[1]]
        pivots = np.floor(np.array(fitting) * scale) if fitting else x[:1]
        found = best_in_block(left["vec_id"].to_numpy(), q, right["vec_id"].to_numpy(), x, pivots, k)
        return pa.table(dict(zip(names, found)))

    keys = "length", "block", "query_block"
    near = queries.groupBy(*keys).cogroup(candidates.groupBy(*keys)).applyInArrow(
        compare, "query_id long, vec_id long, score long"
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
