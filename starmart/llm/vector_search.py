"""Exact nearest vectors by inner product, from an index ordered by impact.

A vector's components, scaled to integers, are its impacts. The index files them in
posting segments, one for each dimension and level of impact, and queries take the
segments from the highest level down. What a vector still has in lower levels bounds
what they can add to its score. Once that bound rules out all but a few vectors, the
few are scored in full, so the result is exact.

Queries and vectors are dealt into parts of bounded size, and each pair of parts is a
piece of work of its own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.storage import stored, table

LEVELS = 8
#: Bytes of the impacts of one part at most, and of parts that need no further cut to keep all cores busy.
PART, LEAST_PART = 32 << 20, 1 << 20
#: Vectors of one index, and queries that go through it at a time.
INDEXED, TOGETHER = 1024, 1024
#: Impacts are cut off here, so that the score of 2,048 dimensions fits a long.
MOST = 2.0**26


class ImpactIndex:
    """Posting segments of some vectors, by descending level of impact."""

    def __init__(self, impacts: np.ndarray):
        self.impacts = impacts
        size = np.abs(impacts)
        levels = np.floor(size * (LEVELS / (size.max(initial=0) + 1))).astype(np.int8)
        self.norms = np.sqrt((impacts**2).sum(1))
        self.levels = []
        for level in range(LEVELS - 1, -1, -1):
            segments = [(dimension, np.flatnonzero(levels[:, dimension] == level)) for dimension in range(impacts.shape[1])]
            rest = np.sqrt((np.where(levels < level, impacts, 0) ** 2).sum(1))
            self.levels.append(([(d, rows, impacts[rows, d, None]) for d, rows in segments if len(rows)], rest))

    def possible(self, queries: np.ndarray, least: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of vector and query that include the ``count`` best of each query, as far as they exceed ``least``."""
        scores = np.zeros((len(self.impacts), len(queries)))
        norms = np.sqrt((queries**2).sum(1))
        for segments, rest in self.levels:
            for dimension, rows, impacts in segments:
                scores[rows] += impacts * queries[:, dimension]
            bound = (rest + 1e-12 * self.norms)[:, None] * norms  # with a margin for rounding
            floor = least
            if len(scores) > count and not np.isfinite(least).all():
                floor = np.maximum(least, np.partition(scores - bound, -count, 0)[-count])
            open_ = scores + bound >= floor
            if open_.sum() * LEVELS <= open_.size:
                break
        return np.nonzero(open_)


def best(found: list[np.ndarray], count: int) -> tuple[list[np.ndarray], np.ndarray]:
    """The ``count`` highest scores of each query, ties to the smaller id, and the place of each, from 0."""
    query, ids, scores = found
    order = np.lexsort((ids, -scores, query))
    query, ids, scores = query[order], ids[order], scores[order]
    place = np.arange(len(query)) - np.searchsorted(query, query)
    return [query[place < count], ids[place < count], scores[place < count]], place[place < count]


def search(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, impacts: np.ndarray, count: int) -> list[np.ndarray]:
    """Place of the query, id and score of the best vectors for each query, its own id left out."""
    order = np.argsort(ids)
    ids, impacts = ids[order], impacts[order]
    results = [[np.zeros(0, np.int64)] * 3]
    indexes = [(ids[a : a + INDEXED], ImpactIndex(impacts[a : a + INDEXED])) for a in range(0, len(ids), INDEXED)]
    for first in range(0, len(queries), TOGETHER):
        some = queries[first : first + TOGETHER]
        held, least = [np.zeros(0, np.int64)] * 3, np.full(len(some), -np.inf)
        for these, index in indexes:
            row, query = index.possible(some, least, count + 1)  # one more, as a query's own vector may be among them
            other = these[row] != query_ids[first + query]
            row, query = row[other], query[other]
            for start in range(0, len(row), 1 << 15):
                a, b = row[start : start + (1 << 15)], query[start : start + (1 << 15)]
                scores = np.einsum("ij,ij->i", index.impacts[a].astype(np.int64), some[b].astype(np.int64))
                held, place = best([np.concatenate(c) for c in zip(held, (b, these[a], scores), strict=True)], count)
            if len(held[0]):
                last = place == count - 1
                least[held[0][last]] = held[2][last] + 0.5  # ids ascend, so later vectors of equal score come too late
        results.append([held[0] + first, *held[1:]])
    return [np.concatenate(c) for c in zip(*results, strict=True)]


def nearest_vectors(queries: DataFrame, vectors: DataFrame, count: int = 5, scale: float = 256) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``count`` vectors with the highest inner products.

    Components count as ``floor(scale * component)``. Ties go to the smaller ``vec_id``,
    and a query's own id is no answer to it. Vectors that are null or empty or hold null
    or non-finite components take no part. Queries meet vectors of their own length
    only. Of several vectors with one id, the least counts; rows without id are left out.
    """

    def sound(rows: DataFrame, name: str) -> DataFrame:
        odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
        kept = rows.where("vec_id is not null and size(embedding) > 0").where(~odd).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
        return stored(kept.withColumn("width", F.size("embedding")), name)

    asked, filed = sound(queries, "queries"), sound(vectors, "vectors")
    size = lambda rows: 8 * (rows.agg(F.sum("width")).first()[0] or 0)
    cores, filed_size = vectors.sparkSession.sparkContext.defaultParallelism, size(filed)
    query_parts = 1 + size(asked) // PART
    vector_parts = max(1 + filed_size // PART, min(cores, 1 + filed_size // LEAST_PART))
    deal = lambda of: F.pmod(F.xxhash64("vec_id"), F.lit(of)).cast("int")
    each = lambda of: F.explode(F.sequence(F.lit(0), F.lit(of - 1)))
    cell = ["width", "query_part", "vector_part"]
    asked = asked.withColumn("query_part", deal(query_parts)).withColumn("vector_part", each(vector_parts))
    filed = filed.withColumn("vector_part", deal(vector_parts)).withColumn("query_part", each(query_parts))

    def impacts(rows: pa.Table) -> np.ndarray:
        values = rows["embedding"].combine_chunks().flatten().to_numpy().astype(np.float64)
        return np.clip(np.floor(scale * values), -MOST, MOST).reshape(len(rows), -1)

    def answer(one: pa.Table, two: pa.Table) -> pa.Table:
        if not len(one) or not len(two):
            query, ids, scores = [np.zeros(0, np.int64)] * 3
        else:
            query, ids, scores = search(one["vec_id"].to_numpy(), impacts(one), two["vec_id"].to_numpy(), impacts(two), count)
        return pa.table({"query_id": one["vec_id"].take(pa.array(query)), "vec_id": ids, "score": scores})

    hits = asked.groupBy(*cell).cogroup(filed.groupBy(*cell)).applyInArrow(answer, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest of all embeddings to each fiftieth one."""
    vectors = table(spark, folder, "embeddings")
    return nearest_vectors(vectors.where("vec_id % 50 = 0"), vectors)
