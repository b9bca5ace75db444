"""Near copies of embeddings by product quantisation and inverted lists, with exact links.

Unit vectors are put into the inverted list of their nearest coarse centre,
and what is left of them is coded by the nearest centre in each subspace.  A
vector looks for partners in its own list and in every other list that can
hold one: those whose border with its own list lies within the linking
distance.  Table look-ups give the distance to a coded vector; with the known
error of the code they rule pairs out, and the cosine of all others is
computed in full.  So no linked pair is missed.

Neighbouring lists are put together in large blocks.  Every two blocks meet
once, in a task that gets those of their vectors that can have partners there.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinledger.llm.components import components
from twinledger.llm.tables import read_table, written

#: Vectors that the centres are fitted on at most (in expectation); all vectors are indexed.
SAMPLE = 20_000
LISTS, PARTS, CODES = 64, 8, 64
#: Every two blocks of vectors meet in one task, so each vector is sent out once for each block.
BLOCK, LEAST_BLOCK, LEAST_BLOCKS = 32_768, 1_024, 8


def centres_of(points: np.ndarray, count: int, rounds: int = 10) -> np.ndarray:
    """At most ``count`` centres of ``points`` by k-means from evenly spread starting points."""
    centres = np.unique(points[:: max(len(points) // count, 1)][:count], axis=0)
    for _ in range(rounds):
        nearest = nearest_centre(points, centres)
        n = np.bincount(nearest, minlength=len(centres))
        sums = np.stack([np.bincount(nearest, column, len(centres)) for column in points.T], axis=1)
        centres = np.where(n[:, None] > 0, sums / np.maximum(n, 1)[:, None], centres)
    return centres


def nearest_centre(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(1) - 2 * points @ centres.T).argmin(1)


class Quantiser:
    """Coarse centres, and the centres of each subspace for what the coarse ones leave."""

    def __init__(self, sample: np.ndarray):
        self.lists = centres_of(sample, min(LISTS, len(sample) // 20 + 1))
        rest = sample - self.lists[nearest_centre(sample, self.lists)]
        self.cuts = np.linspace(0, sample.shape[1], min(PARTS, sample.shape[1]) + 1).astype(int)
        self.parts = [centres_of(rest[:, a:b], CODES) for a, b in zip(self.cuts, self.cuts[1:])]

    def encode(self, points: np.ndarray, centre: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes of ``points`` of one list, and the distance of each to what its code stands for."""
        rest = points - centre
        codes = np.stack([nearest_centre(rest[:, a:b], part) for a, b, part in zip(self.cuts, self.cuts[1:], self.parts)], axis=1)
        coded = np.concatenate([part[codes[:, m]] for m, part in enumerate(self.parts)], axis=1)
        return codes, np.sqrt(((rest - coded) ** 2).sum(1))

    def close_pairs(self, points: np.ndarray, asking: np.ndarray, held: np.ndarray, number: int, reach: float):
        """Places in ``points`` of the pairs of ``asking`` and of ``held``, members of list ``number``, that their codes don't rule out.

        A table for each subspace has the squared distances of some asking
        vectors to its centres; codes look up their sum.  Comes in runs.
        """
        codes, error = self.encode(points[held], self.lists[number])
        most = ((reach + error) ** 2 + 1e-4).astype("f4")[:, None]  # more than single precision can be off
        for at in range(0, len(asking), 256):
            rest = points[asking[at : at + 256]] - self.lists[number]
            tables = [((part**2).sum(1)[:, None] - 2 * part @ rest[:, a:b].T + (rest[:, a:b] ** 2).sum(1)).astype("f4") for a, b, part in zip(self.cuts, self.cuts[1:], self.parts)]
            for begin in range(0, len(held), 2_048):
                some = codes[begin : begin + 2_048]
                total = tables[0][some[:, 0]]
                for m, table in enumerate(tables[1:], 1):
                    total += table[some[:, m]]
                right, left = np.nonzero(total <= most[begin : begin + 2_048])
                yield asking[at + left], held[begin + right]

    def probes(self, points: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
        """The list of each point, and for each list whether it is that one or a partner within ``reach`` can be in it."""
        squares = (points**2).sum(1)[:, None] + (self.lists**2).sum(1) - 2 * points @ self.lists.T
        own = squares.argmin(1)
        between = np.sqrt(((self.lists[:, None] - self.lists[None]) ** 2).sum(2))
        near = squares - squares.min(1)[:, None] <= 2 * between[own] * reach + 1e-9
        return own, near


class Layout:
    """Blocks of about equal size, each of neighbouring lists or of a part of a large one."""

    def __init__(self, held: np.ndarray, block: int):
        self.held, self.begin = held, np.cumsum(held) - held
        self.size = min(block, max(-(-int(held.sum()) // LEAST_BLOCKS), LEAST_BLOCK))
        blocks = np.arange(-(-int(held.sum()) // self.size))
        self.holds = (self.begin[:, None] < (blocks + 1) * self.size) & ((self.begin + held)[:, None] > blocks * self.size) & (held[:, None] > 0)

    def deal(self, lists: np.ndarray, spread: np.ndarray, near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The block of each vector, and for each block whether it is that one or holds a part of a list that is ``near``."""
        own = (self.begin[lists] + spread % self.held[lists]) // self.size
        met = near.astype("f4") @ self.holds.astype("f4") > 0
        met[np.arange(len(own)), own] = True
        return own, met


def connect(root: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Give all places that the links ``left``-``right`` connect the smallest ``root`` among theirs."""
    while True:
        a, b = root[left], root[right]
        apart = a != b
        if not apart.any():
            return
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root[:] = root[root]


def unit_vectors(vectors: DataFrame) -> DataFrame:
    """Distinct usable vectors of ``vectors`` (vec_id, embedding) with a ``node`` number, their copies and smallest vec_id.

    Null and zero vectors and those with null or non-finite components are left out.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    distinct = vectors.where(F.col("embedding").isNotNull() & finite).groupBy(F.col("embedding").alias("vector")).agg(F.count("*").alias("n"))
    return written(vectors.sparkSession, distinct.select(F.monotonically_increasing_id().alias("node"), "vector", "n", F.size("vector").alias("size")), "unit-vectors")


def _matrix(column) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    found = column.flatten().to_numpy().astype("f8").reshape(len(column), -1)
    found = found / np.abs(found).max(1)[:, None]
    return found / np.sqrt((found**2).sum(1))[:, None]


def linked_nodes(nodes: DataFrame, cosine: float, block: int = BLOCK) -> DataFrame:
    """For each node with links to nodes of some pair of blocks: ``n_links``, and ``other``, one that it is connected with there."""
    spark = nodes.sparkSession
    reach = float(np.sqrt(2 - 2 * cosine))
    quantisers = {}
    for row in nodes.groupBy("size").agg(F.count("*").alias("n")).collect():
        drawn = nodes.where((F.col("size") == row["size"]) & (F.pmod(F.xxhash64("node"), F.lit(row.n)) < SAMPLE)).select("vector").limit(2 * SAMPLE).toArrow()
        quantisers[row["size"]] = Quantiser(_matrix(drawn["vector"])) if drawn.num_rows else None
    shared = spark.sparkContext.broadcast(quantisers)

    def by_size(batch):
        table = pa.Table.from_batches([batch])
        for size in set(batch["size"].to_pylist()):
            yield size, table.filter(pa.compute.equal(table["size"], size))

    def place(batches):
        for batch in batches:
            for size, part in by_size(batch):
                own = shared.value[size].probes(_matrix(part["vector"]), reach)[0]
                yield from part.append_column("list", pa.array(own.astype("i4"))).to_batches()

    kind = nodes.schema["vector"].dataType.simpleString()
    columns = f"node long, vector {kind}, n long, size int, list int"
    placed = written(spark, nodes.mapInArrow(place, columns), "lists")
    held = {size: np.zeros(len(quantiser.lists), dtype=np.int64) for size, quantiser in quantisers.items() if quantiser}
    for row in placed.groupBy("size", "list").agg(F.count("*").alias("held")).collect():  # at most LISTS for each length of vectors
        held[row["size"]][row["list"]] = row.held
    layouts = {size: Layout(counts, block) for size, counts in held.items()}

    def deal(batches):
        for batch in batches:
            for size, part in by_size(batch):
                near = shared.value[size].probes(_matrix(part["vector"]), reach)[1]
                blocks, met = layouts[size].deal(part["list"].to_numpy(), part["spread"].to_numpy(), near)
                met = pa.array([np.flatnonzero(row) for row in met], pa.list_(pa.int32()))
                yield from part.drop_columns(["spread"]).append_column("block", pa.array(blocks.astype("i4"))).append_column("met", met).to_batches()

    def link(group: pa.Table) -> pa.Table:
        quantiser, node, copies = shared.value[group["size"][0].as_py()], group["node"].to_numpy(), group["n"].to_numpy()
        lists, blocks, points = group["list"].to_numpy(), group["block"].to_numpy(), _matrix(group["vector"])
        low, high = (np.flatnonzero(blocks == group[side][0].as_py()) for side in ("low", "high"))
        n_links, root = np.zeros(len(node), dtype=np.int64), np.arange(len(node))
        near = quantiser.probes(points[low], reach)[1] if len(low) and len(high) else None
        for number in np.unique(lists[high]) if near is not None else []:
            asking, held = low[near[:, number]], high[lists[high] == number]
            for left, right in quantiser.close_pairs(points, asking, held, number, reach):
                if low[0] == high[0]:  # one block: every pair once
                    left, right = left[left < right], right[left < right]
                for at in range(0, len(left), 1 << 16):
                    a, b = left[at : at + (1 << 16)], right[at : at + (1 << 16)]
                    hit = np.einsum("ij,ij->i", points[a], points[b]) >= cosine
                    a, b = a[hit], b[hit]
                    np.add.at(n_links, a, copies[b])
                    np.add.at(n_links, b, copies[a])
                    connect(root, a, b)
        found = n_links > 0
        return pa.table([pa.array(c[found]) for c in (node, n_links, node[root])], names=["node", "n_links", "other"])

    dealt = placed.withColumn("spread", F.xxhash64("node")).mapInArrow(deal, f"{columns}, block int, met array<int>")
    met = dealt.withColumn("other", F.explode("met")).drop("met").withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
    return written(spark, met.drop("other").groupBy("size", "low", "high").applyInArrow(link, "node long, n_links long, other long"), "linked")


def embedding_classes(vectors: DataFrame, cosine: float = 0.95, block: int = BLOCK) -> DataFrame:
    """Links of each row of ``vectors`` (vec_id, embedding) with a cosine of at least ``cosine``, and its component.

    ``n_links`` counts the other vectors it is linked with; ``component_id`` is
    the smallest vec_id that links reach, its own included.  A vector that
    takes no part has no links.  Vectors of different length are not compared.
    """
    single = vectors.schema["embedding"].dataType.simpleString() == "array<float>"
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<float>" if single else "array<double>"))
    nodes = unit_vectors(rows)
    linked = linked_nodes(nodes, cosine, block)
    found = components(linked.select(F.col("node").alias("a"), F.col("other").alias("b")))
    counts = linked.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    named = nodes.join(counts, "node", "left").join(found, "node", "left")
    named = named.select("vector", (F.col("n") - 1 + F.coalesce("n_links", F.lit(0))).alias("n_links"), F.coalesce("component", "node").alias("component"))
    all_rows = rows.join(named, F.col("embedding") == F.col("vector"), "left")
    all_rows = written(vectors.sparkSession, all_rows.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), "component"), "links-of-rows")
    first = all_rows.where("component IS NOT NULL").groupBy("component").agg(F.min("vec_id").alias("first"))
    component_id = F.coalesce("first", "vec_id")
    return all_rows.join(first, "component", "left").select("vec_id", "n_links", component_id.alias("component_id"), (F.col("vec_id") == component_id).alias("kept"))


def linked_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near copies among all rows of ``embeddings``."""
    return embedding_classes(read_table(spark, sf_dir, "embeddings"))
