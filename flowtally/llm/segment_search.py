"""Exact nearest vectors by inner product, pruned with statistics of vector segments.

The mean of a segment and the length of what deviates from it bound how much the segment can add to
an inner product. Pairs are bounded with few long segments, then with more short ones, and only the
pairs that can still reach the best scores found so far are computed in full.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

GROUP_VECTORS = 8192
GROUP_QUERIES = 2048
SEGMENTS = (4, 16)
_STEP_QUERIES = 128
_STEP_PAIRS = 1 << 18
_HIT_SCHEMA = "query_id long, vec_id long, score long"


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Scaled means and deviation lengths; their inner products bound those of the vectors from above."""
    parts = [p for p in np.array_split(vectors, segments, axis=1) if p.shape[1]]
    means = [p.mean(axis=1) for p in parts]
    scaled = [m * math.sqrt(p.shape[1]) for m, p in zip(means, parts)]
    return np.stack(scaled + [np.linalg.norm(p - m[:, None], axis=1) for m, p in zip(means, parts)], axis=1)


def _products(left: np.ndarray, right: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Inner product of each pair (left[row], right[column])."""
    steps = range(0, len(rows), _STEP_PAIRS)
    return np.concatenate([np.einsum("ij,ij->i", left[rows[s : s + _STEP_PAIRS]], right[columns[s : s + _STEP_PAIRS]]) for s in steps] or [np.zeros(0)])


def best_matches(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row of the query, row of the vector, score) of each query's k best vectors but itself.

    Equal scores go to the smaller id. Vectors hold whole numbers, so scores are exact.
    """
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    statistics = [segment_statistics(vectors, s) for s in SEGMENTS]
    found = []
    for start in range(0, len(queries), _STEP_QUERIES):
        part = queries[start : start + _STEP_QUERIES]
        own = query_ids[start : start + _STEP_QUERIES, None] == ids[None, :]
        bounds = [segment_statistics(part, s) for s in SEGMENTS]
        coarse = bounds[0] @ statistics[0].T
        slack = 1e-9 * (1 + np.abs(coarse).max(initial=0))  # rounding of the bounds
        coarse[own] = -np.inf
        # The exact scores of the most promising vectors set what the others have to reach.
        seeds = min(8 * k, len(ids))
        first = np.argpartition(-coarse, seeds - 1, axis=1)[:, :seeds]
        scores = np.einsum("ij,ikj->ik", part, vectors[first])
        scores[np.take_along_axis(own, first, axis=1)] = -np.inf
        least = np.sort(scores, axis=1)[:, -k] if seeds >= k else np.full(len(part), -np.inf)
        rows, columns = np.nonzero((coarse >= least[:, None] - slack) & ~own)
        for fine, statistic in zip(bounds[1:], statistics[1:]):
            reach = _products(fine, statistic, rows, columns) >= least[rows] - slack
            rows, columns = rows[reach], columns[reach]
        scores = _products(part, vectors, rows, columns)
        keep = scores >= least[rows]
        rows, columns, scores = rows[keep], columns[keep], scores[keep]
        ranked = np.lexsort((columns, -scores, rows))
        rows, columns, scores = rows[ranked], columns[ranked], scores[ranked]
        place = np.arange(len(rows)) - np.searchsorted(rows, rows)
        found.append((rows[place < k] + start, order[columns[place < k]], scores[place < k]))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 3


def _vectors(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    values = table["embedding"].combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return table["vec_id"].to_numpy(), np.floor(256 * values).reshape(table.num_rows, -1)


def is_usable(vector: str) -> Column:
    """Whether the vector isn't null or empty and holds finite components only."""
    finite = f"size({vector}) > 0 and forall({vector}, x -> x is not null and not isnan(x) and abs(x) < double('Infinity'))"
    return F.coalesce(F.expr(finite), F.lit(False))


def nearest_vectors(queries: DataFrame, embeddings: DataFrame, k: int) -> DataFrame:
    """query_id, rank, vec_id and score of each query's k vectors with the largest inner product.

    Components count as floor(256 * x). Both tables are dealt into groups of bounded size and every
    group of queries meets every group of vectors once; a query meets vectors of its own length only.
    Unusable vectors take no part.
    """
    queries, embeddings = (t.select("vec_id", "embedding").where(is_usable("embedding")) for t in (queries, embeddings))
    vector_groups = max(1, math.ceil(embeddings.count() / GROUP_VECTORS))
    query_groups = max(1, math.ceil(queries.count() / GROUP_QUERIES))
    length, own = F.size("embedding").alias("length"), F.xxhash64("vec_id")
    left = queries.select("*", length, F.pmod(own, F.lit(query_groups)).cast("int").alias("q"), F.explode(F.sequence(F.lit(0), F.lit(vector_groups - 1))).alias("v"))
    right = embeddings.select("*", length, F.explode(F.sequence(F.lit(0), F.lit(query_groups - 1))).alias("q"), F.pmod(own, F.lit(vector_groups)).cast("int").alias("v"))

    def match(one: pa.Table, other: pa.Table) -> pa.Table:
        rows = (np.zeros(0, np.int64),) * 3
        if one.num_rows and other.num_rows:
            (query_ids, wanted), (ids, vectors) = _vectors(one), _vectors(other)
            at, near, scores = best_matches(query_ids, wanted, ids, vectors, k)
            rows = (query_ids[at], ids[near], scores.astype(np.int64))
        return pa.table([pa.array(r, pa.int64()) for r in rows], names=["query_id", "vec_id", "score"])

    keys = ["length", "q", "v"]
    hits = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(match, _HIT_SCHEMA)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return hits.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest rows of `embeddings` for every fiftieth row."""
    embeddings = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return nearest_vectors(embeddings.where("vec_id % 50 = 0"), embeddings, 5)
