"""Exact top-k inner products by a dual-tree search over cover trees.

Rows are cut into blocks, and each pair of a query block and a data block is
searched in one task.  Both blocks are indexed: a node has a centre and the
radius that covers its points, and its children cover them with half the
radius or less.  Two nodes are compared point by point only if the largest
inner product that their radii allow reaches the worst k-th score of the
node's queries.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from twinledger.llm.tables import read_table, written

#: Points that a node holds without children, and children that it has at most, but for one with all that they don't cover.
LEAF, BALLS = 128, 64


class CoverNode:
    """Points ``rows`` within ``radius`` of ``centre``; ``children`` share them out."""

    def __init__(self, points: np.ndarray, rows: np.ndarray):
        self.rows = rows
        own = points[rows]
        self.centre = own[0]
        distance = np.sqrt(((own - self.centre) ** 2).sum(1))
        self.radius = float(distance.max())
        self.length = float(np.sqrt((self.centre**2).sum()))
        self.children: list[CoverNode] = []
        if len(rows) > LEAF and self.radius > 0:
            part, count = np.full(len(rows), -1), 0
            while len(left := np.flatnonzero(part < 0)) and count < BALLS:
                near = ((own[left] - own[left[0]]) ** 2).sum(1) <= (self.radius / 2) ** 2
                part[left[near]] = count
                count += 1
            # Points that lie too far apart for balls of half the radius are compared one by one.
            if len(left) <= len(rows) // 2:
                order = np.argsort(part, kind="stable")
                groups = np.split(rows[order], np.flatnonzero(np.diff(part[order])) + 1)
                self.children = [CoverNode(points, group) for group in groups] if len(groups) > 1 else []


def largest_product(a: CoverNode, b: CoverNode) -> float:
    """No inner product of a point of ``a`` with one of ``b`` is above this."""
    bound = float(a.centre @ b.centre) + a.radius * b.length + b.radius * a.length + a.radius * b.radius
    return bound + 1e-9 * abs(bound) + 1


def search(queries: np.ndarray, query_ids: np.ndarray, points: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids of the ``k`` best ``points`` for each of ``queries``, its own id left out; a score of minus infinity fills what is missing.

    Points must be in ascending order of ids, so that equal scores go to the smaller one.
    """
    exact = float(np.abs(queries).sum(1).max() * np.abs(points).max()) < 2**53
    factors = (queries, points.T) if exact else (queries.astype(np.int64).astype(object), points.astype(np.int64).astype(object).T)
    scores = np.full((len(queries), k), -np.inf) if exact else np.full((len(queries), k), -np.inf, dtype=object)
    found = np.full((len(queries), k), np.iinfo(np.int64).max)

    def compare(q: CoverNode, p: CoverNode) -> None:
        if largest_product(q, p) < scores[q.rows, -1].min():
            return
        if not q.children and not p.children:
            new = factors[0][q.rows] @ factors[1][:, p.rows]
            new[query_ids[q.rows][:, None] == ids[p.rows][None, :]] = -np.inf
            better = new >= scores[q.rows, -1:]
            hit, cols = np.flatnonzero(better.any(1)), np.flatnonzero(better.any(0))
            new, at = new[np.ix_(hit, cols)], q.rows[hit]
            all_scores = np.concatenate([scores[at], new], axis=1)
            all_ids = np.concatenate([found[at], np.broadcast_to(ids[p.rows[cols]], new.shape)], axis=1)
            order = np.lexsort((all_ids, -all_scores), axis=1)[:, :k]
            scores[at] = np.take_along_axis(all_scores, order, 1)
            found[at] = np.take_along_axis(all_ids, order, 1)
        elif p.children and (not q.children or len(p.rows) >= len(q.rows)):
            for child in sorted(p.children, key=lambda child: -largest_product(q, child)):
                compare(q, child)
        else:
            for child in q.children:
                compare(child, p)

    compare(CoverNode(queries, np.arange(len(queries))), CoverNode(points, np.arange(len(points))))
    return scores, found


def integer_vectors(vectors: DataFrame, scale: int = 1024, *further: str) -> DataFrame:
    """``vectors`` (vec_id, embedding, ``further`` columns) with floor(scale * x) for each component; rows that are null or hold null or non-finite ones are left out."""
    whole = F.transform("embedding", lambda x: F.floor(scale * x.cast("double")).cast("double"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & (F.size("embedding") > 0) & finite).select(F.col("vec_id").cast("long"), whole.alias("vector"), *further)


def top_products(vectors: DataFrame, is_query, k: int = 10, block: int = 4_096, query_block: int = 2_048) -> DataFrame:
    """The ``k`` rows of ``vectors`` (vec_id, vector) with the highest inner product for each row where ``is_query`` holds.

    A row is no match for its own id; ties go to the smaller vec_id, and a
    query with fewer candidates gets all.  Only vectors of equal length are
    compared.  ``vector`` holds whole numbers as doubles.
    """
    spark = vectors.sparkSession
    vectors = written(spark, vectors.withColumn("size", F.size("vector")), "vectors")
    queries = vectors.where(is_query)
    n, n_queries = vectors.count(), queries.count()
    blocks, query_blocks = -(-n // block) or 1, -(-n_queries // query_block) or 1
    deal = lambda count: F.pmod(F.xxhash64("vec_id", "vector"), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    key = ["size", "part", "query_part"]
    data = vectors.withColumn("part", deal(blocks)).withColumn("query_part", every(query_blocks))
    asked = queries.withColumn("query_part", deal(query_blocks)).withColumn("part", every(blocks))

    def matrix(table: pa.Table) -> np.ndarray:
        return table["vector"].combine_chunks().values.to_numpy().reshape(table.num_rows, -1)

    def match(asked: pa.Table, data: pa.Table) -> pa.Table:
        names = ["query_id", "vec_id", "score"]
        if not asked.num_rows or not data.num_rows:
            return pa.table([pa.array([], pa.int64())] * 3, names=names)
        data = data.sort_by("vec_id")
        query_ids = asked["vec_id"].to_numpy()
        scores, ids = search(matrix(asked), query_ids, matrix(data), data["vec_id"].to_numpy(), k)
        there = scores > -np.inf
        return pa.table([pa.array(np.repeat(query_ids, there.sum(1))), pa.array(ids[there]), pa.array([int(s) for s in scores[there]], pa.int64())], names=names)

    asked = asked.toDF(*asked.columns)  # columns of its own, as both sides come from one table
    found = asked.groupBy(key).cogroup(data.groupBy(key)).applyInArrow(match, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 10 nearest rows of ``embeddings`` by integer inner product for every hundredth vector."""
    return top_products(integer_vectors(read_table(spark, sf_dir, "embeddings")), F.col("vec_id") % 100 == 0)
