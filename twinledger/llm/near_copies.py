"""Near copies of texts by consistent weighted sampling over TF-IDF weighted word shingles.

A shingle is five words in a row; its weight is its count in the text times its
inverse document frequency, counted over all different texts.  Improved consistent weighted sampling draws one
shingle per hash so that two texts agree as often as their weighted Jaccard
similarity; texts that agree in all draws of some band are candidates, and
their similarity is then computed in full.

Equal texts are one text throughout.  In a band's group of up to ``PAIRED``
texts every pair is compared.  A larger group is first spanned by a tree of the
pairs that share most draws, fewer pairs than texts.  That joins most near
copies at low cost, but can miss a pair among many texts built on one template.
So all pairs left between classes follow that can be similar at all: two texts
with a similarity of 0.8 share one of the rarest shingles that make up a fifth
of their weight, and half of their draws.  Of these, the ``FIRST`` most
promising pairs of every two classes are compared first, and the others only
where those leave the classes apart.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from twinledger.llm.components import components
from twinledger.llm.tables import read_table, texts_of, written

WORDS, SIMILAR = 5, 0.8
BANDS, DRAWS = 10, 3
PAIRED, BLOCK, FIRST = 16, 2_048, 8
#: Texts that agree in fewer draws are not compared; a pair with a similarity of 0.8 falls below once in 4,000 times.
AGREED = BANDS * DRAWS // 2
#: Characters of the texts whose shingles are counted together.
RUN = 1 << 23
#: Shingles are ordered by how many texts hold one of the same bucket; more buckets make fewer pairs, not other results.
BUCKETS = 1 << 20

_RANDOM = np.random.default_rng(20)
_BYTE = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE[65:91] = _BYTE[97:123]
_BLANK = np.zeros(256, dtype=bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True
_ODD = _RANDOM.integers(1, 1 << 63, BANDS * DRAWS, dtype=np.uint64) | np.uint64(1)
# Gamma(2, 1) draws of the sampling method, picked by bits of a shingle's hash.
_R = _RANDOM.gamma(2, 1, 1 << 12).astype("f4")
_LOG_C = np.log(_RANDOM.gamma(2, 1, 1 << 12)).astype("f4")


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return h ^ (h >> np.uint64(29))


def shingles(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and counts of the distinct shingles of ``text``; a text of fewer words is one shingle, a blank one has none.

    Words are runs without ASCII white space, A-Z read as a-z.
    """
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), dtype=np.uint8)
    blank = _BLANK[data]
    edges = np.flatnonzero(np.diff(np.concatenate([[True], blank, [True]])))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    place = np.arange(len(data), dtype=np.uint64) - np.repeat(starts, np.diff(np.append(starts, len(data)))).astype(np.uint64) if starts[0] == 0 else None
    if place is None:
        return shingles(text.lstrip(" \t\n\r\v\f"))
    letters = np.where(blank, np.uint64(0), _mixed(_BYTE[data] + place * np.uint64(0xD6E8FEB86659FD93)))
    words = _mixed(np.add.reduceat(letters, starts) + (ends - starts).astype(np.uint64))
    n = max(len(words) - WORDS + 1, 1)
    found = np.zeros(n, dtype=np.uint64)
    for k in range(min(WORDS, len(words))):
        found = _mixed(found + words[k : k + n])
    return np.unique(found, return_counts=True)


def inverse_frequency(held: np.ndarray, texts: int) -> np.ndarray:
    """The weight of shingles that ``held`` of all ``texts`` have (see ``Weights``)."""
    return 2 - np.log(held) / np.log(max(texts, 2))


class Weights:
    """Inverse document frequencies of shingles: 1 for one in all texts, 2 for one in a single text.

    They are 1 + log(texts / texts with the shingle) / log(texts): divided by
    the logarithm of all texts, so that the words in which near copies differ
    do not weigh more and more as a corpus grows.  Shingles not in
    ``shingle``, which is in ascending order, are in a single text.
    """

    def __init__(self, shingle=(), held=(), texts: int = 2):
        self.shingle = np.asarray(shingle, dtype=np.uint64)
        self.weight = np.append(inverse_frequency(np.asarray(held), texts), 2.0)

    def of(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Shingles of ``text`` and their weights."""
        found, counts = shingles(text)
        at = np.searchsorted(self.shingle, found)
        known = at < len(self.shingle)
        known[known] = self.shingle[at[known]] == found[known]
        return found, counts * self.weight[np.where(known, at, -1)]


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity of two sets of weighted shingles, each in ascending order of hashes."""
    at = np.searchsorted(a[0], b[0])
    at[at == len(a[0])] = 0
    both = a[0][at] == b[0]
    shared = np.minimum(a[1][at[both]], b[1][both]).sum()
    return float(shared / (a[1].sum() + b[1].sum() - shared))


def text_runs(docs: DataFrame, runs: int) -> DataFrame:
    """The texts of ``docs`` (digest, text) dealt into ``runs`` by digest, most copies left out."""

    def once(batches):
        for batch in batches:
            first = dict(zip(reversed(batch["digest"].to_pylist()), range(batch.num_rows - 1, -1, -1)))
            yield batch.take(pa.array(sorted(first.values()), pa.int64()))

    texts = docs.where("text IS NOT NULL").select(F.md5("text").alias("digest"), "text").mapInArrow(once, "digest string, text string")
    return texts.select(F.pmod(F.xxhash64("digest"), F.lit(runs)).alias("run"), "digest", "text")


def shingles_of_run(run: pa.Table) -> tuple[list[str], list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
    """The digests of the different texts of ``run``, the shingles of each with their counts, and the shingles of all in one array."""
    texts = dict(zip(run["digest"].to_pylist(), run["text"].to_pylist()))
    found = [shingles(text) for text in texts.values()]
    return list(texts), found, np.concatenate([np.zeros(0, dtype=np.uint64), *(own for own, _ in found)])


def document_frequencies(texts: DataFrame, bits: int) -> DataFrame:
    """For each run of ``texts`` (see ``text_runs``) and each bucket, how many of all texts hold the run's shingles, in ascending order.

    A bucket has the shingles that share their first ``bits`` bits.  Within
    it they go by their last 32, which two of a billion shingles rarely share.
    """

    def send(run: pa.Table) -> pa.Table:
        shingle, held = np.unique(shingles_of_run(run)[2], return_counts=True)
        ends = np.searchsorted(shingle >> np.uint64(64 - bits), np.arange((1 << bits) + 1, dtype=np.uint64)).astype("i4")
        lists = [pa.ListArray.from_arrays(pa.array(ends), pa.array(column)) for column in (shingle.astype("u4").view("i4"), held.astype("i4"))]
        return pa.table([pa.repeat(run["run"][0], 1 << bits), pa.array(np.arange(1 << bits)), *lists], names=["run", "bucket", "shingles", "held"])

    def count(bucket: pa.Table) -> pa.Table:
        bucket = bucket.combine_chunks()
        shingle, held = (bucket[c].combine_chunks().flatten().to_numpy() for c in ("shingles", "held"))
        _, at = np.unique(shingle, return_inverse=True)
        ends = np.concatenate([[0], np.cumsum(bucket["shingles"].combine_chunks().value_lengths().to_numpy())]).astype("i4")
        summed = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.bincount(at, held)[at].astype("i4")))
        return pa.table([bucket["run"], bucket["bucket"], summed], names=["run", "bucket", "held"])

    sent = texts.groupBy("run").applyInArrow(send, "run long, bucket long, shingles array<int>, held array<int>")
    return sent.where(F.size("shingles") > 0).groupBy("bucket").applyInArrow(count, "run long, bucket long, held array<int>")


def draws(text: str, weights: Weights) -> np.ndarray:
    """What ``sampled`` draws from ``text``."""
    return sampled(*weights.of(text))


def sampled(found: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """For each hash function, 32 bits that name the shingle and level that consistent weighted sampling draws from weighted shingles."""
    if not len(found):
        return np.zeros(0, dtype=np.int32)
    h = found * _ODD[:, None]
    h ^= h >> np.uint64(32)
    bits = h.astype(np.uint32)
    r = _R.take(bits & 0xFFF, mode="clip")
    beta = (h >> np.uint64(40)).astype(np.uint32).astype("f4") * np.float32(2**-24)
    level = np.floor(np.log(weight).astype("f4") / r + beta)
    cost = _LOG_C.take(bits >> 12 & 0xFFF, mode="clip") - r * (level - beta + 1)
    best = cost.argmin(1)
    drawn = _mixed(found[best] + level[np.arange(len(best)), best].astype("i8").astype(np.uint64))
    return drawn.astype(np.uint32).view(np.int32)


def sketches(docs: DataFrame) -> tuple[DataFrame, int]:
    """For each different text of ``docs`` its digest, its draws and how many texts hold each of its shingles; and the number of texts with words."""
    size = docs.agg(F.sum(F.length("text")).alias("characters"), F.count_distinct(F.when(F.col("text").rlike(r"[^ \t\n\x0B\f\r]"), F.md5("text"))).alias("texts")).first()
    runs = (size.characters or 0) // RUN + 1
    texts = text_runs(docs, runs)

    def draw(run: pa.Table, counts: pa.Table) -> pa.Table:
        digests, found, together = shingles_of_run(run)
        _, at = np.unique(together, return_inverse=True)
        held = counts.sort_by("bucket")["held"].combine_chunks().flatten().to_numpy()[at]
        weights, ends = inverse_frequency(held, size.texts), np.cumsum([0, *(len(own) for own, _ in found)])
        drawn = [sampled(own, n * weights[i:j]) for (own, n), i, j in zip(found, ends.tolist(), ends[1:].tolist())]
        of_each = pa.ListArray.from_arrays(pa.array(ends.astype("i4")), pa.array(held))
        return pa.table([pa.array(digests, pa.string()), pa.array(drawn, pa.list_(pa.int32())), of_each], names=["digest", "draws", "held"])

    counts = document_frequencies(texts, max(1, (runs - 1).bit_length()))
    return texts.groupBy("run").cogroup(counts.groupBy("run")).applyInArrow(draw, "digest string, draws array<int>, held array<int>"), size.texts


def likely_pairs(pairs: DataFrame, sketch: DataFrame) -> DataFrame:
    """The ``pairs`` that agree in at least ``AGREED`` draws."""
    agree = F.aggregate(F.zip_with("draws_a", "draws_b", lambda x, y: (x == y).cast("int")), F.lit(0), lambda n, x: n + x)
    both = pairs.distinct().join(sketch.toDF("b", "draws_b"), "b").join(sketch.toDF("a", "draws_a"), "a")
    return both.where(agree >= AGREED).select("a", "b")


def spanning_tree(drawn: np.ndarray) -> tuple[list[int], list[int]]:
    """Places of pairs that join the texts of ``drawn`` (a column of draws each) by the most draws they can share.

    Grows from the first text; what shares fewer than ``AGREED`` draws with all
    texts so far begins a new tree.  Ties are broken at random, so that no
    text takes part in most pairs.
    """
    n, random = drawn.shape[1], np.random.default_rng(drawn.shape[1])
    most, partner, outside = np.zeros(n), np.zeros(n, dtype=np.int64), np.ones(n, dtype=bool)
    left, right, at = [], [], 0
    for _ in range(n - 1):
        outside[at] = False
        agree = (drawn == drawn[:, at : at + 1]).sum(0) + random.random(n)
        closer = agree > most
        most[closer], partner[closer] = agree[closer], at
        at = int(np.where(outside, most, -1).argmax())
        if most[at] >= AGREED:
            left.append(int(partner[at]))
            right.append(at)
    return left, right


def spanning_pairs(members: DataFrame, sketch: DataFrame) -> DataFrame:
    """Pairs (a, b) of the trees that span each group of ``members`` (band, hash, size, digest).

    A group of more than ``BLOCK`` texts is dealt into blocks, differently in
    each band, so that trees of one band join those of another.
    """

    def span(group: pa.Table) -> pa.Table:
        group = group.sort_by("digest")
        left, right = spanning_tree(np.array(group["draws"].to_pylist(), dtype=np.int32).T.copy())
        return pa.table([group["digest"].take(pa.array(side, pa.int64())) for side in (left, right)], names=["a", "b"])

    block = F.pmod(F.xxhash64("digest", "band"), F.ceil(F.col("size") / BLOCK)).alias("block")
    dealt = members.join(sketch, "digest").select("band", "hash", block, "digest", "draws")
    pairs = dealt.groupBy("band", "hash", "block").applyInArrow(span, "a string, b string")
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many shingles of ``texts`` (weighted shingles) fall into each of ``BUCKETS`` buckets."""

    def count(batches):
        n = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            n += np.bincount(batch["shingles"].flatten().to_numpy() & (BUCKETS - 1), minlength=BUCKETS)
        found = np.flatnonzero(n)
        yield pa.record_batch([pa.array(found), pa.array(n[found])], names=["bucket", "n"])

    rows = texts.select("shingles").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(BUCKETS, dtype=np.int64)
    counts[rows["bucket"].to_numpy()] = rows["n"].to_numpy()
    return counts


def pairs_across(classes: np.ndarray, blocks: np.ndarray, total: np.ndarray, rest: np.ndarray, marks: np.ndarray, most: int = 1 << 18):
    """Places of the pairs of different ``classes`` that can be similar, and their common draws, in runs.

    If there are two ``blocks``, the texts of a pair are of different ones.
    All texts share a shingle; ``rest`` is what each weighs from there on, in
    the order of shingles.  If it is the first they share, they have no more
    than that in common.  ``marks`` has the last byte of each text's draws.
    """
    order = np.argsort(classes, kind="stable")
    classes, blocks, total, rest, marks = classes[order], blocks[order], total[order], rest[order], marks[order]
    end = np.searchsorted(classes, classes, "right")
    one_block = (blocks == blocks[0]).all()
    step = max(1, most // len(order))
    for at in range(0, len(order), step):
        begin = end[at : at + step]
        n = len(order) - begin
        left = np.repeat(np.arange(at, at + len(n)), n)
        right = np.arange(len(left)) + np.repeat(begin - np.cumsum(n) + n, n)
        least = SIMILAR / (1 + SIMILAR) * (total[left] + total[right])
        fit = (np.minimum(rest[left], rest[right]) >= least * (1 - 1e-9)) & (one_block | (blocks[left] != blocks[right]))
        left, right = left[fit], right[fit]
        agreed = (marks[left] == marks[right]).sum(1)
        fit = agreed >= AGREED
        yield order[left[fit]], order[right[fit]], agreed[fit]


def first_shingles(texts: DataFrame) -> DataFrame:
    """For each text of ``texts`` (digest, class, draws, weighted shingles) the shingles of which similar texts share one.

    Shingles are put in one order, rare ones first.  Similar texts share one
    that begins at most 1 - SIMILAR into the weight of each.
    """
    counts = texts.sparkSession.sparkContext.broadcast(bucket_counts(texts))

    def first(batches):
        for batch in batches:
            ends = batch["shingles"].offsets.to_numpy().tolist()
            shingles, weights = batch["shingles"].values.to_numpy(), batch["weights"].values.to_numpy()
            often = counts.value[shingles & (BUCKETS - 1)]
            found = []
            for i, j in zip(ends, ends[1:]):
                order = i + np.lexsort((shingles[i:j], often[i:j]))
                rest = weights[order][::-1].cumsum()[::-1]
                n = int((rest >= SIMILAR * rest[0] * (1 - 1e-9)).sum())
                found.append((shingles[order[:n]], np.full(n, rest[0]), rest[:n]))
            if found:
                text = pa.array(np.repeat(np.arange(len(found)), [len(part[0]) for part in found]))
                marks = batch["draws"].flatten().to_numpy().astype(np.uint8).reshape(len(found), -1)
                columns = [batch["digest"], batch["class"], pa.array([row.tobytes() for row in marks], pa.binary())]
                columns = [column.take(text) for column in columns] + [pa.array(np.concatenate(column)) for column in zip(*found)]
                yield pa.record_batch(columns, names=["digest", "class", "marks", "shingle", "total", "rest"])

    return texts.select("digest", "class", "draws", "shingles", "weights").mapInArrow(first, "digest string, class string, marks binary, shingle long, total double, rest double")


def pairs_between_classes(texts: DataFrame) -> DataFrame:
    """All pairs (a, b) of ``texts`` (see ``first_shingles``) of different classes that can be similar, with their classes and common draws.

    The holders of a shingle are dealt into blocks of about ``BLOCK``, and
    every two blocks meet in a row of their own.
    """

    def pair(batches):
        for batch in batches:
            ends, texts = batch["texts"].offsets.to_numpy().tolist(), batch["texts"].values
            digest, block, total, rest = texts.field("digest"), *(texts.field(c).to_numpy() for c in ("block", "total", "rest"))
            classes = texts.field("class").dictionary_encode().indices.to_numpy()
            marks = np.frombuffer(b"".join(texts.field("marks").to_pylist()), dtype=np.uint8).reshape(-1, BANDS * DRAWS)
            for i, j in zip(ends, ends[1:]):
                for left, right, agreed in pairs_across(classes[i:j], block[i:j], total[i:j], rest[i:j], marks[i:j]):
                    if len(left):
                        sides = [column.take(pa.array(i + side)) for column in (digest, texts.field("class")) for side in (left, right)]
                        yield pa.record_batch([*sides, pa.array(agreed, pa.int32())], names=["a", "b", "class_a", "class_b", "agreed"])

    first = written(texts.sparkSession, first_shingles(texts), "first-shingles")
    shared = first.groupBy("shingle").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"), F.min("class").alias("least"), F.max("class").alias("most")).where("least < most")
    dealt = first.join(shared.select("shingle", "blocks"), "shingle").withColumn("block", F.pmod(F.xxhash64("digest"), "blocks"))
    met = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    rows = met.groupBy("shingle", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    pairs = rows.agg(F.collect_list(F.struct("digest", "class", "marks", "block", "total", "rest")).alias("texts")).select("texts").mapInArrow(pair, "a string, b string, class_a string, class_b string, agreed int")
    turned = pairs.where("a > b").select(F.col("b").alias("a"), F.col("a").alias("b"), F.col("class_b").alias("class_a"), F.col("class_a").alias("class_b"), "agreed")
    return pairs.where("a < b").union(turned).distinct()


def join_classes(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """``node`` and ``component`` for the classes that ``pairs`` of similar texts (see ``pairs_between_classes``) join.

    One similar pair joins two classes, so the pairs that share most draws
    are compared first, and the rest only between classes still apart.
    """
    spark, classes = pairs.sparkSession, [F.least("class_a", "class_b"), F.greatest("class_a", "class_b")]
    placed = written(spark, pairs.withColumn("place", F.row_number().over(Window.partitionBy(*classes).orderBy(F.desc("agreed"), "a", "b"))), "pairs")

    def links(some: DataFrame) -> DataFrame:
        return similar_pairs(some.select("a", "b"), texts).join(some, ["a", "b"]).select(F.col("class_a").alias("a"), F.col("class_b").alias("b")).distinct()

    first = written(spark, links(placed.where(F.col("place") <= FIRST)), "similar")
    found = components(first)
    names = [found.select(F.col("node").alias(f"class_{side}"), F.col("component").alias(f"joined_{side}")) for side in "ab"]
    others = placed.where(F.col("place") > FIRST).join(names[0], "class_a", "left").join(names[1], "class_b", "left")
    apart = others.where(F.coalesce("joined_a", "class_a") != F.coalesce("joined_b", "class_b")).select("a", "b", "class_a", "class_b")
    more = written(spark, links(written(spark, apart, "pairs")), "similar")
    return found if more.isEmpty() else components(first.union(more))


def weighted_shingles(texts: DataFrame, n: int) -> DataFrame:
    """The weighted shingles of ``texts`` (digest, text, and how many of all ``n`` texts hold each shingle)."""

    def weigh(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                found = [shingles(text) for text in texts_of(part["text"])]
                counts = np.concatenate([n_own for _, n_own in found])
                ends = pa.array(np.concatenate([[0], np.cumsum([len(x) for x, _ in found])]).astype("i4"))
                weights = counts * inverse_frequency(part["held"].flatten().to_numpy(), n)
                lists = [pa.ListArray.from_arrays(ends, pa.array(column)) for column in (np.concatenate([x for x, _ in found]).view("i8"), weights)]
                yield pa.record_batch([part["digest"], *lists], names=["digest", "shingles", "weights"])

    return texts.select("digest", "text", "held").mapInArrow(weigh, "digest string, shingles array<long>, weights array<double>")


def similar_pairs(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The ``pairs`` (a, b) of digests whose ``texts`` (weighted shingles) have a Jaccard similarity of SIMILAR or more."""

    def rows(batch, side):
        lists = batch[f"shingles_{side}"], batch[f"weights_{side}"]
        ends = lists[0].offsets.to_numpy()
        shingle, weight = lists[0].values.to_numpy().view("u8"), lists[1].values.to_numpy()
        return [(shingle[i:j], weight[i:j]) for i, j in zip(ends.tolist(), ends[1:].tolist())]

    def compare(batches):
        for batch in batches:
            kept = [similarity(a, b) >= SIMILAR for a, b in zip(rows(batch, "a"), rows(batch, "b"))]
            yield pa.record_batch([batch["a"], batch["b"]], names=["a", "b"]).filter(pa.array(kept, pa.bool_()))

    both = pairs.join(texts.toDF("b", "shingles_b", "weights_b"), "b").join(texts.toDF("a", "shingles_a", "weights_a"), "a")
    return both.mapInArrow(compare, "a string, b string")


def near_copy_classes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``digest`` of the text and ``class_id`` for each row of ``docs`` (doc_id, text).

    Rows with the same class_id, the digest of one of their texts, are near
    copies of each other, directly or through others.  Texts without words
    are alone: their class_id is null.
    """
    spark = docs.sparkSession
    sketched, n = sketches(docs)
    rows = written(spark, sketched, "sketches").where(F.size("draws") > 0)
    bands = F.array(*(F.xxhash64(F.slice("draws", 1 + band * DRAWS, DRAWS)) for band in range(BANDS)))
    members = rows.select("digest", bands.alias("bands")).select("digest", F.posexplode("bands").alias("band", "hash"))
    sizes = members.groupBy("band", "hash").agg(F.count("*").alias("size")).where("size > 1")
    members = written(spark, members.join(sizes, ["band", "hash"]), "members")
    found = members.select("digest").distinct()
    sketch = written(spark, rows.select("digest", "draws").join(found, "digest", "left_semi"), "sketch")
    texts = docs.select(F.md5("text").alias("digest"), "text").join(found, "digest", "left_semi").dropDuplicates(["digest"])
    wanted = written(spark, weighted_shingles(texts.join(rows.select("digest", "held"), "digest"), n), "shingles")

    small, large = members.where(F.col("size") <= PAIRED), members.where(F.col("size") > PAIRED)
    group = ["band", "hash"]
    pairs = small.select(*group, F.col("digest").alias("a")).join(small.select(*group, F.col("digest").alias("b")), group).where("a < b")
    pairs = likely_pairs(pairs.select("a", "b"), sketch).union(spanning_pairs(large, sketch)).distinct()
    compared = written(spark, pairs, "pairs")
    links = written(spark, similar_pairs(compared, wanted), "similar")
    found = components(links)
    classed = large.select("digest").distinct().join(found, F.col("digest") == F.col("node"), "left").select("digest", F.coalesce("component", "digest").alias("class"))
    pairs = pairs_between_classes(wanted.join(classed, "digest").join(sketch, "digest")).join(compared, ["a", "b"], "left_anti")
    joined = join_classes(pairs, wanted).toDF("class", "joined")
    lone = joined.join(found, F.col("class") == F.col("node"), "left_anti").select(F.col("class").alias("node"), F.col("class").alias("component"))
    found = found.union(lone).join(joined, F.col("component") == F.col("class"), "left").select("node", F.coalesce("joined", "component").alias("component"))
    named = rows.join(found, F.col("digest") == F.col("node"), "left").select("digest", F.coalesce("component", "digest").alias("class_id"))
    return docs.select(F.col("doc_id").cast("long"), F.md5("text").alias("digest")).join(named, "digest", "left").select("doc_id", "digest", "class_id")


def representatives(classes: DataFrame) -> DataFrame:
    """The row of each class with the smallest doc_id (a null one last), of ``near_copy_classes``."""
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "digest")).alias("first")
    return classes.where("class_id IS NOT NULL").groupBy("class_id").agg(first).select("class_id", "first.doc_id", "first.digest")


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each class of near copies, all its columns kept; texts without words all stay."""
    classes = written(docs.sparkSession, near_copy_classes(docs), "classes")
    keys = [F.coalesce("doc_id", F.lit(0)).alias("id_or_0"), F.col("doc_id").isNull().alias("no_id"), "digest"]
    copies = classes.where("class_id IS NOT NULL").groupBy(*keys).agg(F.count("*").alias("rows"))
    kept = representatives(classes).select(*keys).join(copies, ["id_or_0", "no_id", "digest"]).alias("kept")
    row = docs.alias("row")  # ``docs`` may have columns of any name
    doc_id = F.col("row.doc_id")
    mine = (F.md5("row.text") == F.col("kept.digest")) & (F.coalesce(doc_id, F.lit(0)) == F.col("kept.id_or_0")) & (doc_id.isNull() == F.col("kept.no_id"))
    once = row.join(kept.where("rows = 1"), mine, "left_semi")
    repeated = row.join(kept.where("rows > 1"), mine, "left_semi").dropDuplicates(["doc_id", "text"])
    blank = docs.where(F.col("text").isNull() | F.col("text").rlike(r"^[ \t\n\x0B\f\r]*$"))
    return once.union(repeated).union(blank)


def classed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each row of ``documents`` with the smallest doc_id of its class of near copies, and whether it is that one."""
    classes = near_copy_classes(read_table(spark, sf_dir, "documents"))
    first = representatives(classes).select("class_id", F.col("doc_id").alias("first"))
    class_id = F.coalesce("first", "doc_id")
    return classes.join(first, "class_id", "left").select("doc_id", class_id.alias("class_id"), (F.col("doc_id") == class_id).alias("kept"))
