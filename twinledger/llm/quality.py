"""Text quality by an interpolated modified Kneser-Ney model of trusted text.

The model runs over the characters as they are written, four at a time.  A
character is one UTF-16 unit, or two beyond the first 65,536, so an n-gram
fits 64 bits in any script.  All trusted text is counted; joins of the count
tables, sharded by n-gram, give probabilities and back-off weights, and joins
with those give each different n-gram of the documents its probability.  Tasks
look up the most frequent ones; all others are joined with the documents they
stand in.  A document's perplexity is held against a quantile of trusted
documents of its language and length: that of a few characters varies so much
that it says nothing about long text.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from twinledger.llm.subwords import forget_encoders
from twinledger.llm.tables import joinable, read_table, small_batches, texts_of, written

ORDER, BITS = 4, 16
#: N-grams whose probabilities are looked up in the tasks; all others are joined.
FREQUENT = 1 << 18
#: This quantile of trusted documents' perplexity is the limit for all of their language and length.
QUANTILE = 0.999
#: With fewer trusted documents of a language and length, the limit comes from shorter ones or other languages.
LEAST_DOCUMENTS = 50
#: Lengths are classed by powers of two.
LENGTHS = 32


def text_grams(texts: list[str], most: int = 1 << 19):
    """For runs of ``texts``: where the run begins, the n-gram that ends at each symbol, and where each text's begin.

    Each text is followed by an end mark, which counts as a symbol; what
    stands before its first symbols is the mark between documents.
    """
    at, mark = 0, b"\0\0" * (ORDER - 1)
    while at < len(texts):
        begin, size = at, 0
        while at < len(texts) and (at == begin or size + len(texts[at]) < most):
            size += len(texts[at])
            at += 1
        run = [text.replace("\0", " ").encode("utf-16-le", "surrogatepass") for text in texts[begin:at]]
        symbol = np.frombuffer(mark + b"".join(text + mark for text in run), dtype="<u2")
        grams = np.zeros(len(symbol) - ORDER + 1, dtype=np.uint64)
        for back in range(ORDER):
            grams <<= np.uint64(BITS)
            grams |= symbol[back : back + len(grams)]
        lengths = np.array([len(text) // 2 + ORDER - 1 for text in run])
        starts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
        within = np.ones(len(grams) + ORDER, dtype=bool)  # all but the marks that only pad out the space between texts
        for back in range(1, ORDER - 1):
            within[starts + lengths - back] = False
        yield begin, grams[within[: len(grams)]].view(np.int64), np.concatenate([[0], np.cumsum(lengths - ORDER + 2)[:-1]])


def count_grams(docs: DataFrame) -> DataFrame:
    """How often each n-gram of characters occurs in the texts of ``docs``."""

    def count(batches):
        forget_encoders()
        for batch in small_batches(batches):
            for _, grams, _ in text_grams(texts_of(batch["text"])):
                gram, n = np.unique(grams, return_counts=True)
                yield pa.record_batch([pa.array(gram), pa.array(n.astype("i8"))], names=["gram", "n"])

    return docs.select("text").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def last_symbols(size: int) -> Column:
    """The last ``size`` symbols of the column ``gram``."""
    return F.col("gram") if size == ORDER else F.col("gram").bitwiseAND(F.lit((1 << BITS * size) - 1))


def estimate(counts: DataFrame) -> DataFrame:
    """Interpolated modified Kneser-Ney estimates from counts of the longest n-grams.

    Rows: ``size``, ``gram`` and ``p``, its last symbol's probability after the
    others; or, with a null ``p``, ``gram`` as a context and its ``backoff``.
    Shorter n-grams count by the number of symbols seen before them.  The row
    of size 0 has the share of each symbol below the single ones: all symbols
    seen have the same, and so has any unknown one.
    """
    tables = {ORDER: counts}
    for size in range(ORDER - 1, 0, -1):
        tables[size] = tables[size + 1].groupBy(last_symbols(size).alias("gram")).agg(F.count("*").alias("n"))
    share = 1 / (tables[1].count() + 1)
    lower, results = None, [counts.sparkSession.range(1).select(F.lit(0).alias("size"), F.col("id").alias("gram"), F.lit(share).alias("p"), F.lit(None).cast("double").alias("backoff"))]
    for size in range(1, ORDER + 1):
        table = tables[size]
        of = table.agg(*(F.count_if(F.col("n") == k).alias(f"n{k}") for k in (1, 2, 3, 4))).first()
        scale = of.n1 / (of.n1 + 2 * of.n2) if of.n1 and of.n2 else 0.5
        ratios = [(k + 1) * of[k] / of[k - 1] if of[k - 1] else 1.0 for k in (1, 2, 3)]
        cuts = [min(max(k - scale * ratio, 0.1), k - 0.1) for k, ratio in enumerate(ratios, 1)]
        cut = F.when(F.col("n") == 1, cuts[0]).when(F.col("n") == 2, cuts[1]).otherwise(cuts[2])
        table = table.select("gram", F.shiftrightunsigned("gram", BITS).alias("context"), "n", cut.alias("cut"))
        contexts = table.groupBy("context").agg(F.sum("n").alias("total"), (F.sum("cut") / F.sum("n")).alias("backoff"))
        table = table.join(contexts, "context")
        if lower is None:
            below = F.lit(share)
        else:
            table = table.withColumn("suffix", last_symbols(size - 1)).join(lower.select(F.col("gram").alias("suffix"), F.col("p").alias("below")), "suffix")
            below = F.col("below")
        p = (F.col("n") - F.col("cut")) / F.col("total") + F.col("backoff") * below
        lower = written(counts.sparkSession, table.select("gram", p.alias("p")), f"grams-{size}")
        results.append(lower.select(F.lit(size).alias("size"), "gram", "p", F.lit(None).cast("double").alias("backoff")))
        results.append(contexts.select(F.lit(size), F.col("context"), F.lit(None).cast("double"), "backoff"))
    return written(counts.sparkSession, reduce(DataFrame.union, results), "gram-estimates")


def log_probabilities(counts: DataFrame, estimates: DataFrame) -> DataFrame:
    """``counts`` (gram, n; each n-gram once) with ``log_p``, the log probability of the last symbol after the others.

    An n-gram that the model has not seen backs off to shorter ones.
    """
    rows = counts.select("gram", "n", F.lit(estimates.where("size = 0").first().p).alias("p"))
    for size in range(1, ORDER + 1):
        of_size = estimates.where(F.col("size") == size)
        seen = of_size.where("p is not null").select(F.col("gram").alias("part"), F.col("p").alias("seen"))
        contexts = of_size.where("p is null").select(F.col("gram").alias("context"), "backoff")
        if size == 1:  # at most one row for each symbol
            seen, contexts = F.broadcast(seen), F.broadcast(contexts)
        rows = rows.withColumn("part", last_symbols(size)).withColumn("context", F.shiftrightunsigned("part", BITS))
        p = F.coalesce("seen", F.coalesce("backoff", F.lit(1.0)) * F.col("p"))
        rows = rows.join(seen, "part", "left").join(contexts, "context", "left").select("gram", "n", p.alias("p"))
    return rows.select("gram", "n", F.log("p").alias("log_p"))


def text_digest(text: Column) -> Column:
    """A digest that stands for a text; null text is empty."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def scored(docs: DataFrame, estimates: DataFrame, counts: DataFrame | None = None, frequent: int = FREQUENT) -> DataFrame:
    """doc_id, lang, digest of the text, class of length and perplexity of each row of ``docs``; null text is empty.

    ``counts`` are those of ``docs``, if they are known.  The end of a text counts as a symbol.
    """
    spark = docs.sparkSession
    known = written(spark, log_probabilities(count_grams(docs) if counts is None else counts, estimates), "gram-scores")
    top = known.orderBy(F.desc("n"), "gram").limit(frequent).select("gram", "log_p").toArrow()
    table = spark.sparkContext.broadcast((top["gram"].to_numpy(), np.append(top["log_p"].to_numpy(), 0.0)))
    names = ["row", "doc_id", "lang", "digest", "length", "symbols", "logs", "others"]

    def score(batches):
        row, (grams_known, log_p) = TaskContext.get().partitionId() << 40, table.value
        for batch in small_batches(batches):
            texts = texts_of(batch["text"])
            for begin, grams, starts in text_grams(texts):
                place = pc.fill_null(pc.index_in(pa.array(grams), value_set=pa.array(grams_known)), -1).to_numpy()
                ends, other = np.append(starts, len(grams)), np.flatnonzero(place < 0)
                others = pa.ListArray.from_arrays(pa.array(np.searchsorted(other, ends), pa.int32()), pa.array(grams[other]))
                lengths = pa.array([len(text).bit_length() for text in texts[begin : begin + len(starts)]], pa.int32())
                part, rows = batch.slice(begin, len(starts)), pa.array(np.arange(row, row + len(starts)))
                sums = pa.array(np.add.reduceat(log_p[place], starts))
                yield pa.record_batch([rows, part["doc_id"], part["lang"], part["digest"], lengths, pa.array(np.diff(ends)), sums, others], names=names)
                row += len(starts)

    schema = "row long, doc_id long, lang string, digest binary, length int, symbols long, logs double, others array<long>"
    texts = docs.select(F.col("doc_id").cast("long"), "lang", "text", text_digest(F.col("text")).alias("digest"))
    rows = written(spark, texts.mapInArrow(score, schema), "text-scores")
    more = rows.select("row", F.explode("others").alias("gram")).join(known, "gram").groupBy("row").agg(F.sum("log_p").alias("more"))
    logs = F.col("logs") + F.coalesce("more", F.lit(0.0))
    return rows.join(more, "row", "left").select("doc_id", "lang", "digest", "length", F.exp(-logs / F.col("symbols")).alias("perplexity"))


def trusted(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``labels`` (doc_id, quality) calls good."""
    good = joinable(labels.where("quality = 1").select(F.col("doc_id").alias("trusted_id")).distinct())
    return docs.select("doc_id", "lang", "text").join(good, F.col("doc_id") == F.col("trusted_id"), "left_semi")


def limits_by_length(rows) -> dict[str | None, list[float]]:
    """The limit of each language for each class of length; ``None`` holds those for languages with few trusted documents.

    ``rows`` has lang, length, the number n of trusted documents, their
    quantile (most) and their highest perplexity.  A class with few of them
    takes the limit of the next shorter one, which is rather too high than too
    low; without one, the highest perplexity of its length in any language.
    """
    limits, highest = {None: []}, max(row.highest for row in rows)
    for length in range(LENGTHS):
        same = [row for row in rows if row.length == length]
        if sum(row.n for row in same) >= LEAST_DOCUMENTS:
            highest = max(row.highest for row in same)
        limits[None].append(highest)
    for lang in {row.lang for row in rows} - {None}:
        own = {row.length: row.most for row in rows if row.lang == lang and row.n >= LEAST_DOCUMENTS}
        if own:
            shorter = [max((k for k in own if k <= length), default=None) for length in range(LENGTHS)]
            limits[lang] = [limits[None][length] if k is None else own[k] for length, k in enumerate(shorter)]
    return limits


def train_quality(docs: DataFrame, labels: DataFrame):
    """Estimates from the trusted part of ``docs`` and the highest perplexities accepted (see ``limits_by_length``).

    Without trusted text there are no limits.
    """
    good = trusted(docs, labels)
    counts = written(docs.sparkSession, count_grams(good), "gram-counts")
    if counts.isEmpty():
        return None, {}
    estimates = estimate(counts)
    limit = F.percentile_approx("perplexity", QUANTILE, 10_000).alias("most")
    rows = scored(good, estimates, counts).groupBy("lang", "length").agg(limit, F.count("*").alias("n"), F.max("perplexity").alias("highest")).collect()
    return estimates, limits_by_length(rows)


def judged(docs: DataFrame, estimates: DataFrame, limits: dict) -> DataFrame:
    """``scored`` rows of ``docs`` with the limit for their language and length, and whether they are kept."""
    rows = scored(docs, estimates)
    known = rows.sparkSession.createDataFrame([(k, v) for k, v in limits.items() if k is not None] or [("", limits[None])], "known string, limits array<double>")
    most = F.element_at(F.coalesce("limits", F.array(*map(F.lit, limits[None]))), F.col("length") + 1)
    return rows.join(F.broadcast(known), F.col("lang") == F.col("known"), "left").select("doc_id", "lang", "digest", "perplexity", most.alias("most"), (F.col("perplexity") <= most).alias("kept"))


def judge_quality(docs: DataFrame, estimates: DataFrame | None, limits: dict) -> DataFrame:
    """Perplexity of each row of ``docs``, the limit for its language and length, and whether the row is kept."""
    if estimates is None:
        return docs.select(F.col("doc_id").cast("long"), "lang", F.lit(None).cast("double").alias("perplexity"), F.lit(None).cast("double").alias("most"), F.lit(True).alias("kept"))
    return judged(docs, estimates, limits).drop("digest")


def drop_poor(docs: DataFrame, estimates: DataFrame | None, limits: dict) -> DataFrame:
    """The rows of ``docs`` within the limit for their language and length, with all their columns.

    Rows are told apart by text and language, which decide alone, so doc_id may repeat or be null.
    """
    if estimates is None:
        return docs
    poor = judged(docs, estimates, limits).where(~F.col("kept")).select("digest", "lang").distinct()
    poor = joinable(written(docs.sparkSession, poor, "poor-texts"))
    return docs.join(poor, (text_digest(docs["text"]) == poor["digest"]) & docs["lang"].eqNullSafe(poor["lang"]), "left_anti")


def judged_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every row of ``documents`` under a model of the text that ``labels`` calls good."""
    docs = read_table(spark, sf_dir, "documents")
    return judge_quality(docs, *train_quality(docs, read_table(spark, sf_dir, "labels")))
