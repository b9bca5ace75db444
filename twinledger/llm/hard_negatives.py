"""Hard negatives for training on labelled embeddings, found exactly by an inverted multi-index.

Two codebooks, one for each half of the vectors, form a grid of cells.  The
inner product with any row of a cell is at most the sum of two half scores,
each taken at a centre and raised by the radius that covers its rows.  A heap
visits an anchor's cells by that sum and stops once every score window is
certified: no cell left can hold a row that belongs in it.  Cells are dealt to
tasks in bins of neighbours.  An anchor visits its best bin first; what it
finds there rules out other bins as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from twinledger.llm.embedding_copies import centres_of, nearest_centre
from twinledger.llm.tables import written

#: Rows that the codebooks are fitted on at most (in expectation), and centres in each; all rows are indexed.
SAMPLE, CENTRES = 20_000, 64
#: Rows and anchors that one task compares, and rows that a heap's first stop covers.
BLOCK, ASKED, FIRST = 8_192, 2_048, 1_024
LOWEST, HIGHEST = -(2**62), 2**62


class MultiIndex:
    """Codebooks for both halves of the vectors of one length, their radii, and the bins of cells."""

    def __init__(self, sample: np.ndarray, rows: int):
        self.middle = sample.shape[1] // 2
        count = min(CENTRES, int((rows / 64) ** 0.5) + 1)
        self.centres = [centres_of(half, count) for half in self.halves(sample)]
        self.radii = [np.zeros(len(centres)) for centres in self.centres]

    def halves(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return points[:, : self.middle], points[:, self.middle :]

    def place(self, points: np.ndarray) -> list[np.ndarray]:
        """The centre of both halves of each point, then the distances to them."""
        near = [nearest_centre(half, centres) for half, centres in zip(self.halves(points), self.centres)]
        far = [np.sqrt(((half - centres[at]) ** 2).sum(1)) for half, centres, at in zip(self.halves(points), self.centres, near)]
        return near + far

    def fill(self, cells: list) -> None:
        """Take in the rows and radii of all cells, and join neighbours to bins of about ``BLOCK`` rows."""
        self.first, self.second = (np.array([cell[name] for cell in cells]) for name in ("first", "second"))
        for radii, at, name in (self.radii[0], self.first, "first_reach"), (self.radii[1], self.second, "second_reach"):
            np.maximum.at(radii, at, np.array([cell[name] for cell in cells]))
        rows = np.cumsum([0] + [cell["rows"] for cell in cells])
        self.starts = np.unique(rows[:-1] // BLOCK, return_index=True)[1]  # the first cell of each bin

    def bin_of(self, first: int, second: int) -> int:
        cell = np.searchsorted(self.first * len(self.centres[1]) + self.second, first * len(self.centres[1]) + second)
        return int(np.searchsorted(self.starts, cell, "right")) - 1

    def half_bounds(self, anchors: np.ndarray) -> list[np.ndarray]:
        """For each anchor and centre, the largest score of a half that belongs to the centre."""
        bounds = []
        for half, centres, radii in zip(self.halves(anchors), self.centres, self.radii):
            found = half @ centres.T + np.sqrt((half**2).sum(1))[:, None] * radii
            bounds.append(found + 1e-9 * np.abs(found) + 1e-3)
        return bounds

    def bin_bounds(self, anchors: np.ndarray) -> np.ndarray:
        """For each anchor and bin, the largest score of a row in the bin."""
        first, second = self.half_bounds(anchors)
        return np.maximum.reduceat(first[:, self.first] + second[:, self.second], self.starts, axis=1)


def by_bound(first: np.ndarray, second: np.ndarray) -> Iterator[tuple[float, int, int]]:
    """All pairs of entries of two arrays with their sum, largest sum first."""
    a, b = np.argsort(-first).tolist(), np.argsort(-second).tolist()
    first, second = first[a].tolist(), second[b].tolist()
    heap = [(-first[0] - second[0], 0, 0)]
    while heap:
        bound, i, j = heappop(heap)
        yield -bound, a[i], b[j]
        if i + 1 < len(a):
            heappush(heap, (-first[i + 1] - second[j], i + 1, j))
        if i == 0 and j + 1 < len(b):
            heappush(heap, (-first[0] - second[j + 1], 0, j + 1))


def highest(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, equal ones by smaller id."""
    at = np.arange(len(scores))
    if len(scores) > k:
        at = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    return at[np.lexsort((ids[at], -scores[at]))[:k]]


class Block:
    """Rows of one bin, in the order of their cells, searched for one anchor at a time."""

    def __init__(self, index: MultiIndex, held: pa.Table):
        held = held.sort_by([("first", "ascending"), ("second", "ascending")])
        self.index, self.points = index, matrix(held["vector"])
        self.ids, self.labels = held["vec_id"].to_numpy(), held["label"].to_numpy()
        first, second = held["first"].to_numpy(), held["second"].to_numpy()
        ends = np.flatnonzero(np.diff(first) | np.diff(second)) + 1
        starts = np.concatenate([[0], ends])
        self.cells = {(first[a], second[a]): (a, b) for a, b in zip(starts.tolist(), [*ends.tolist(), len(first)])}
        self.used = np.unique(first), np.unique(second)

    def search(self, anchor: np.ndarray, bounds: list[np.ndarray], candidate: np.ndarray, lows: list[int], highs: list[int], k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids and scores of the ``k`` best candidates in each window from a low to a high score."""
        best = [(np.zeros(0, "i8"), np.zeros(0)) for _ in lows]
        needed = list(lows)
        rows, waiting, stop = [], 0, FIRST
        first, second = self.used

        def take_in():
            at = np.concatenate([np.arange(a, b) for a, b in rows])
            at = at[candidate[at]]
            scores = self.points[at] @ anchor
            for w, (low, high) in enumerate(zip(needed, highs)):
                inside = (scores >= low) & (scores <= high)
                if inside.any():
                    ids, found = np.concatenate([best[w][0], self.ids[at[inside]]]), np.concatenate([best[w][1], scores[inside]])
                    top = highest(found, ids, k)
                    best[w] = ids[top], found[top]
                    if len(top) == k:
                        needed[w] = found[top[-1]]

        for bound, i, j in by_bound(bounds[0][first], bounds[1][second]):
            if bound < min(needed):
                break
            if cell := self.cells.get((first[i], second[j])):
                rows.append(cell)
                waiting += cell[1] - cell[0]
            if waiting >= stop:
                take_in()
                rows, waiting, stop = [], 0, 2 * stop
        if rows:
            take_in()
        return best


def matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Vectors of whole numbers as rows of a matrix, in single precision if all their products are exact in it."""
    found = vectors.combine_chunks().flatten().to_numpy().reshape(len(vectors), -1)
    return found.astype("f4") if float((found**2).sum(1).max()) < 2**22 else found


def best_rows(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best of ``found`` (anchor_id, window, vec_id, score) for each anchor and window, with their rank."""
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def build_index(rows: DataFrame) -> tuple[DataFrame, dict[int, MultiIndex]]:
    """``rows`` (vec_id, label, vector, size) with their cells and bins, and the index for each length of vectors."""
    spark = rows.sparkSession
    indexes = {}
    for size, n in rows.groupBy("size").count().collect():
        drawn = rows.where((F.col("size") == size) & (F.pmod(F.xxhash64("vec_id", "vector"), F.lit(n)) < SAMPLE)).select("vector").limit(2 * SAMPLE).toArrow()
        drawn = drawn if drawn.num_rows else rows.where(F.col("size") == size).select("vector").limit(1).toArrow()
        indexes[size] = MultiIndex(matrix(drawn["vector"]).astype("f8"), n)
    shared = spark.sparkContext.broadcast(indexes)
    names = ["first", "second", "first_reach", "second_reach"]

    def place(batches):
        for batch in batches:
            table = pa.Table.from_batches([batch])
            for size in set(batch["size"].to_pylist()):
                part = table.filter(pa.compute.equal(table["size"], size))
                for name, column in zip(names, shared.value[size].place(matrix(part["vector"]).astype("f8"))):
                    part = part.append_column(name, pa.array(column))
                yield from part.to_batches()

    placed = written(spark, rows.mapInArrow(place, "vec_id long, label long, vector array<double>, size int, first long, second long, first_reach double, second_reach double"), "cells")
    reach = [F.max(name).alias(name) for name in names[2:]]
    cells = placed.groupBy("size", "first", "second").agg(F.count("*").alias("rows"), *reach).orderBy("size", "first", "second").collect()  # at most CENTRES squared for each length
    for size, index in indexes.items():
        index.fill([cell for cell in cells if cell["size"] == size])
    held = [(cell["size"], cell["first"], cell["second"], indexes[cell["size"]].bin_of(cell["first"], cell["second"]), cell["rows"]) for cell in cells]
    bins = spark.createDataFrame(held, "size int, first long, second long, bin int, n long")
    bins = bins.withColumn("parts", F.ceil(F.sum("n").over(Window.partitionBy("size", "bin")) / (2 * BLOCK)).cast("int")).drop("n")
    return placed.drop(*names[2:]).join(F.broadcast(bins), ["size", "first", "second"]), indexes


def in_windows(anchors: DataFrame, rows: DataFrame, indexes: dict[int, MultiIndex], same_label: bool, k: int) -> DataFrame:
    """The ``k`` best rows of the anchor's label, or of all others, in each of an anchor's score windows.

    ``anchors`` has anchor_id, label, vector, size and the arrays ``lows`` and
    ``highs``; a row is no match for an anchor of its own vec_id.
    """
    spark = anchors.sparkSession
    shared = spark.sparkContext.broadcast(indexes)
    fields = "anchor_id long, label long, vector array<double>, size int, lows array<long>, highs array<long>"
    anchors = anchors.select("anchor_id", "label", "vector", "size", "lows", "highs")

    def route(nearest: bool):
        def choose(batches):
            for batch in batches:
                bins = []
                for size, vector, lows in zip(*(batch[name].to_pylist() for name in ("size", "vector", "lows"))):
                    bounds = shared.value[size].bin_bounds(np.array([vector]))[0]
                    best = int(bounds.argmax())
                    bins.append([best] if nearest else [at for at in np.flatnonzero(bounds >= min(lows)).tolist() if at != best])
                yield batch.append_column("bins", pa.array(bins, pa.list_(pa.int32())))

        return choose

    def match(asked: pa.Table, held: pa.Table) -> pa.Table:
        found = []
        if asked.num_rows and held.num_rows:
            index = shared.value[held["size"][0].as_py()]
            block, vectors = Block(index, held), matrix(asked["vector"])
            bounds = index.half_bounds(vectors.astype("f8"))
            columns = (asked[name].to_pylist() for name in ("anchor_id", "label", "lows", "highs"))
            for row, (anchor_id, label, lows, highs) in enumerate(zip(*columns)):
                candidate = ((block.labels == label) == same_label) & (block.ids != anchor_id)
                for window, (ids, scores) in enumerate(block.search(vectors[row], [half[row] for half in bounds], candidate, lows, highs, k)):
                    found += [(anchor_id, window, id, int(score)) for id, score in zip(ids.tolist(), scores.tolist())]
        columns = zip(*found) if found else [[]] * 4
        types = pa.int64(), pa.int32(), pa.int64(), pa.int64()
        return pa.table([pa.array(column, kind) for column, kind in zip(columns, types)], names=["anchor_id", "window", "vec_id", "score"])

    def visit(anchors: DataFrame, nearest: bool, name: str) -> DataFrame:
        routed = written(spark, anchors.mapInArrow(route(nearest), fields + ", bins array<int>"), f"{name}-bins")
        routed = routed.withColumn("bin", F.explode("bins")).drop("bins")
        loads = routed.groupBy("size", "bin").agg(F.ceil(F.count("*") / ASKED).cast("int").alias("ask_parts"))
        deal = lambda column, count: F.pmod(F.xxhash64(column), F.col(count)).cast("int")
        every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
        held = rows.join(F.broadcast(loads), ["size", "bin"]).withColumn("part", deal("vec_id", "parts")).withColumn("ask_part", every("ask_parts"))
        parts = rows.select("size", "bin", "parts").distinct()  # one row for each bin
        asked = routed.join(F.broadcast(loads), ["size", "bin"]).join(F.broadcast(parts), ["size", "bin"])
        asked = asked.withColumn("ask_part", deal("anchor_id", "ask_parts")).withColumn("part", every("parts"))
        asked = asked.toDF(*asked.columns)
        key = ["size", "bin", "part", "ask_part"]
        found = asked.groupBy(key).cogroup(held.groupBy(key)).applyInArrow(match, "anchor_id long, window int, vec_id long, score long")
        return written(spark, best_rows(found, k).drop("rank"), name)

    near = visit(anchors, True, "near-rows")
    reached = near.groupBy("anchor_id", "window").agg(F.count("*").alias("n"), F.min("score").alias("score")).where(F.col("n") == k)
    reached = reached.groupBy("anchor_id").agg(F.map_from_entries(F.collect_list(F.struct("window", "score"))).alias("reached"))
    raised = F.transform("lows", lambda low, window: F.greatest(low, F.try_element_at("reached", window)))
    further = anchors.join(reached, "anchor_id", "left").withColumn("lows", F.when(F.col("reached").isNull(), F.col("lows")).otherwise(raised))
    return best_rows(near.union(visit(further.drop("reached"), False, "further-rows")), k)


def hard_negatives(vectors: DataFrame, is_anchor, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95) -> DataFrame:
    """For each anchor and each of its best ``positives``, the best ``negatives`` that score ``least`` to ``most`` percent of the positive.

    ``vectors`` has vec_id, label and ``vector``, whole numbers as doubles; a
    row's score is its inner product with the anchor, exact below 2**53.
    Positives are other rows of the anchor's label, negatives rows of another
    one.  Equal scores go by smaller vec_id, and an anchor with fewer matches
    gets all.  Rows with a null in any of the three columns take no part, and
    only vectors of equal length are compared.  Rows that repeat a vec_id are
    all candidates, but only one of them, the first by label and vector, is an
    anchor.  An empty table gives no rows.
    """
    spark = vectors.sparkSession
    usable = vectors.where("vec_id IS NOT NULL AND label IS NOT NULL AND size(vector) > 0")
    rows = written(spark, usable.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "vector", F.size("vector").alias("size")), "labelled-vectors")
    placed, indexes = build_index(rows)
    anchors = rows.where(is_anchor).groupBy(F.col("vec_id").alias("anchor_id")).agg(F.min(F.struct("label", "vector", "size")).alias("row")).select("anchor_id", "row.*")
    asked = anchors.withColumn("lows", F.array(F.lit(LOWEST))).withColumn("highs", F.array(F.lit(HIGHEST)))
    near = written(spark, in_windows(asked, placed, indexes, True, positives), "positives")
    low, high = F.ceil(F.col("score") * least / 100), F.floor(F.col("score") * most / 100)
    windows = near.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("rank", low.alias("low"), high.alias("high")))).alias("windows"))
    asked = anchors.join(windows, "anchor_id").withColumn("lows", F.col("windows.low")).withColumn("highs", F.col("windows.high"))
    far = in_windows(asked, placed, indexes, False, negatives).select("anchor_id", "window", "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
    near = near.select("anchor_id", (F.col("rank") - 1).alias("window"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return far.join(near, ["anchor_id", "window"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
