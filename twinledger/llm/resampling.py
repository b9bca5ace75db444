"""Importance resampling of documents towards the word use of a target set.

Texts become hashed counts of word runs: a table of 256 bytes lower-cases the
UTF-8 text and blanks what separates words, and crc32 seeded with the hash of
the words before extends each run.  A bucket's gain says how much more often
the target has its runs; a document's weight is the sum over its runs.  Adding
Gumbel noise to the weights and keeping the highest draws documents without
replacement, in proportion to the exponentials of their weights.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from twinledger.llm.tables import read_table, texts_of, written

BUCKETS = 10_000
#: Lower-cases A-Z and turns every ASCII byte but letters and digits into a blank.
PLAIN = bytes(byte if byte > 127 or chr(byte).isalnum() else 32 for byte in bytes(range(256)).lower())
#: Bytes of text whose words are held at once, and distinct hashes that a counter holds.
SLICE, HELD = 1 << 20, 1 << 20


def word_runs(text: str) -> Iterator[tuple[int, list[int]]]:
    """Number of words and hashes of all runs of one to three words, for each slice of ``text``."""
    plain = text.encode().translate(PLAIN)
    at, ones, twos = 0, [], []  # the last hashes of the slice before, which its next words extend
    while at < len(plain):
        end = plain.find(b" ", at + SLICE)
        end = len(plain) if end < 0 else end
        words = plain[at:end].split()
        at = end
        new = list(map(crc32, words))
        further = list(map(b" ".__add__, words))
        # Without a word before, the first one extends nothing.
        pairs = list(map(crc32, further[0 if ones else 1 :], ones + new))
        triples = list(map(crc32, further[max(0, 2 - len(ones) - len(twos)) :], twos + pairs))
        yield len(words), new + pairs + triples
        ones, twos = (ones + new)[-1:], (twos + pairs)[-1:]


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many word runs of all ``texts`` (text) fall into each bucket."""

    def count(batches):
        total, hashes = np.zeros(buckets, "i8"), Counter()

        def fold():
            keys = np.fromiter(hashes.keys(), "i8", len(hashes)) % buckets
            np.add.at(total, keys, np.fromiter(hashes.values(), "i8", len(hashes)))
            hashes.clear()

        for batch in batches:
            for text in texts_of(batch["text"]):
                for _, runs in word_runs(text):
                    hashes.update(runs)
                    if len(hashes) > HELD:
                        fold()
        fold()
        held = np.flatnonzero(total)
        yield pa.record_batch([pa.array(held), pa.array(total[held])], names=["bucket", "n"])

    found = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(buckets, "i8")
    for bucket, n in found.collect():  # one row for each bucket
        counts[bucket] = n
    return counts


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed share in the target to that in the source, rounded down."""
    size, all_source, all_target = len(source), float(source.sum()), float(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (all_source + size) / ((s + 1) * (all_target + size)))) for s, t in zip(source.tolist(), target.tolist())], "i8")


def weighted(docs: DataFrame, gain: np.ndarray) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` (word runs, repeats counted) and ``weight`` of every row of ``docs``."""
    shared = docs.sparkSession.sparkContext.broadcast(gain)  # one number for each bucket

    def weigh(batches):
        gain = shared.value
        for batch in batches:
            sums = np.zeros((3, batch.num_rows), "i8")
            for row, text in enumerate(texts_of(batch["text"])):
                for n_words, runs in word_runs(text):
                    hashes = np.array(runs, "i8")
                    sums[:, row] += n_words, len(runs), gain[hashes % len(gain)].sum()
            yield pa.record_batch([batch["doc_id"], *map(pa.array, sums)], names=["doc_id", "n_words", "n_features", "weight"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``least_words`` words, more likely the more they read like ``target``.

    Returns every row of ``docs`` (doc_id, text) with its ``n_features``,
    ``weight``, ``score`` and ``rank``, which is null for rows not drawn.  Null
    or empty text has no words and a weight of 0.  Equal scores rank by
    doc_id.  Rows that repeat a doc_id share its noise, and each can be drawn;
    a row without a doc_id has no score and isn't drawn.
    """
    spark = docs.sparkSession
    share = (F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10).cast("long") + 0.5) / 2**32
    noise = F.floor(-1000 * F.log(-F.log(share)))
    scored = weighted(docs, gains(bucket_counts(docs), bucket_counts(target))).withColumn("score", F.col("weight") + noise)
    scored = written(spark, scored.withColumn("can_win", (F.col("n_words") >= least_words) & F.col("score").isNotNull()), "weights")
    # A written range sort numbers the rows: by part, and by place within it.
    order = [F.desc("can_win"), F.desc("score"), "doc_id"]
    placed = scored.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id())
    placed = written(spark, placed.select("*", F.shiftright("place", 33).alias("part"), F.col("place").bitwiseAND((1 << 33) - 1).alias("at")), "ranking")
    parts = placed.groupBy("part").agg(F.count("*").alias("n"), F.count_if("can_win").alias("winners"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"), F.sum("winners").over(Window.partitionBy()).alias("winners"))
    rank = F.col("before") + F.col("at") + 1
    drawn = F.col("can_win") & (rank <= F.floor(F.col("winners") * percent / 100))
    return placed.join(F.broadcast(parts), "part").select("doc_id", "n_features", "weight", "score", F.when(drawn, rank).alias("rank"))


def documents_like_benchmark(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All ``documents`` with their weights towards the ``benchmark`` texts, and the ranks of the twentieth that is drawn."""
    return resample(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
