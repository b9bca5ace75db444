"""Toxicity grades by cumulative-link ordinal regression on sparse text features.

A document's features are its distinct words and their beginnings, so that
inflected forms of one abusive stem count together.  One weight vector serves
all grade thresholds: P(grade > k) = sigmoid(w.x - threshold_k), with ascending
thresholds.  The expected severity is the sum of these probabilities.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinledger.llm.subwords import Memo, forget_encoders
from twinledger.llm.tables import keep_rows, read_table, small_batches, texts_of, written

#: Labelled documents that a model is fitted on at most (in expectation), and features it keeps at most.
MOST_DOCUMENTS = 20_000
MOST_FEATURES = 4_000
#: Words that a task remembers the terms of; Python workers keep the memory they once took, so this stays small.
REMEMBERED = 50_000
MARKS = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~0123456789"


def _terms(word: str) -> tuple[str, ...]:
    word = word.strip(MARKS)
    return (word, *(word[:n] + "*" for n in range(4, min(7, len(word))))) if 1 < len(word) <= 40 else ()


def features(text: str, terms: Memo) -> set[str]:
    """The distinct lower-case words of ``text`` and their first 4 to 6 letters."""
    return {term for word in set(text.lower().split()) for term in terms[word]}


def sample_labelled(docs: DataFrame, labels: DataFrame, label: str, most: int = MOST_DOCUMENTS) -> DataFrame:
    """Texts with their label for about ``most`` labelled documents at most, drawn by a hash of doc_id.

    Rows without a doc_id or label take no part.  The drawn labels are few
    enough to be broadcast, so no text is moved.
    """
    known = labels.select(F.col("doc_id").alias("labelled_id"), F.col(label).alias("label")).dropna().distinct()
    share = min(1.0, most / max(known.count(), 1))
    drawn = known.where(F.pmod(F.xxhash64("labelled_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    return docs.select("doc_id", "text").join(F.broadcast(drawn), F.col("doc_id") == F.col("labelled_id")).select("text", "label")


def choose_features(sample: DataFrame, most: int = MOST_FEATURES, least_documents: int = 5) -> dict[str, float]:
    """The terms that set apart the positive documents of ``sample``, with their log odds."""

    def count(batches):
        forget_encoders()
        terms, seen, n = Memo(_terms, REMEMBERED), {0: Counter(), 1: Counter()}, Counter()
        for batch in small_batches(batches):
            for text, label in zip(texts_of(batch["text"]), batch["label"].to_pylist()):
                seen[int(label > 0)].update(features(text, terms))
                n[int(label > 0)] += 1
        rows = [(term, seen[1][term], seen[0][term]) for term in seen[1]]  # what no positive text holds here adds only clean counts
        rows += [(term, 0, k) for term, k in seen[0].items() if k > 1 and term not in seen[1]]
        rows.append((None, n[1], n[0]))
        for at in range(0, len(rows), 100_000):
            a, b, c = zip(*rows[at : at + 100_000])
            yield pa.record_batch([pa.array(a, pa.string()), pa.array(b, pa.int64()), pa.array(c, pa.int64())], names=["term", "toxic", "clean"])

    partial = sample.mapInArrow(count, "term string, toxic long, clean long")
    counts = written(sample.sparkSession, partial.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")), "term-counts")
    total = counts.where("term IS NULL").first()
    if not total:
        return {}
    toxic_rate, clean_rate = (F.col("toxic") + 0.5) / (total.toxic + 1), (F.col("clean") + 0.5) / (total.clean + 1)
    scored = counts.where(F.col("term").isNotNull() & (F.col("toxic") >= least_documents)).withColumn("odds", F.log(toxic_rate / clean_rate))
    best = scored.where("odds > 1").orderBy(F.desc(F.col("odds") * F.sqrt("toxic")), "term").limit(most)
    return {row.term: row.odds for row in best.collect()}


@dataclass
class Severity:
    """A fitted model: weights of terms and ascending thresholds between grades."""

    weights: dict[str, float]
    thresholds: list[float]

    def above(self, texts: list[str], terms: Memo) -> np.ndarray:
        """P(grade > k) of each text, a column for each threshold."""
        weights = self.weights
        score = np.array([sum(weights[t] for t in features(text, terms)) for text in texts]).reshape(-1, 1)
        return 1 / (1 + np.exp(np.clip(np.array(self.thresholds) - score, -60, 60)))


def fit_ordinal(rows: list[list[int]], grades: list[int], n_features: int, steps: int = 400, ridge: float = 1e-4) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds of a cumulative-link model, by Adam on the likelihood with a ridge penalty.

    ``rows`` lists each document's features.  The first threshold is free and
    each further one lies above by the exponential of a parameter.
    """
    y = np.array(grades)
    levels = max(int(y.max(initial=0)), 1)
    row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    column = np.array([f for r in rows for f in r], dtype=np.int64)
    sigmoid = lambda v: 1 / (1 + np.exp(-np.clip(v, -60, 60)))
    x = np.concatenate([np.zeros(n_features), [1.0], np.zeros(levels - 1)])
    mean, square = np.zeros_like(x), np.zeros_like(x)
    for step in range(1, steps + 1):
        w, gaps = x[:n_features], np.exp(x[n_features + 1 :])
        cuts = np.concatenate([[-np.inf], x[n_features] + np.concatenate([[0.0], np.cumsum(gaps)]), [np.inf]])
        score = np.bincount(row, w[column], len(rows)) if len(rows) else np.zeros(0)
        upper, lower = sigmoid(cuts[y + 1] - score), sigmoid(cuts[y] - score)
        inside = np.maximum(upper - lower, 1e-12)
        to_upper, to_lower = upper * (1 - upper) / inside, -lower * (1 - lower) / inside  # of the log likelihood, by cut
        by_score = -(to_upper + to_lower)
        by_cut = np.bincount(y + 1, to_upper, levels + 2) + np.bincount(y, to_lower, levels + 2)
        after = np.cumsum(by_cut[1 : levels + 1][::-1])[::-1]
        gradient = np.concatenate([np.bincount(column, by_score[row], n_features), after[:1], after[1:] * gaps]) / max(len(rows), 1)
        gradient[:n_features] -= ridge * w
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        x += 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return x[:n_features], x[n_features] + np.concatenate([[0.0], np.cumsum(np.exp(x[n_features + 1 :]))])


def train_severity(docs: DataFrame, labels: DataFrame, grades: tuple[int, ...] = (3, 6)) -> Severity:
    """Fit severity grades from the 0/1 labels in ``labels`` (doc_id, toxic) of ``docs``.

    Grade 0 is a clean document.  A toxic one has grade 1, and one more for
    each of ``grades`` that its number of distinct telling words reaches.
    Without toxic examples every document is graded as clean.
    """
    sample = sample_labelled(docs, labels, "toxic")
    odds = choose_features(sample)
    names = sorted(odds)
    place = {name: k for k, name in enumerate(names)}

    def grade(batches):
        terms = Memo(_terms, REMEMBERED)
        for batch in small_batches(batches):
            found = [[place[t] for t in features(text, terms) if t in place] for text in texts_of(batch["text"])]
            telling = [sum(odds[names[k]] > 3 and not names[k].endswith("*") for k in row) for row in found]
            levels = [int(label > 0) and 1 + sum(n >= least for least in grades) for n, label in zip(telling, batch["label"].to_pylist())]
            yield pa.record_batch([pa.array(levels, pa.int64()), pa.array(found, pa.list_(pa.int64()))], names=["grade", "found"])

    rows = sample.mapInArrow(grade, "grade long, found array<long>").collect()
    if not names:
        return Severity({}, [60.0])
    weights, thresholds = fit_ordinal([r.found for r in rows], [r.grade for r in rows], len(names))
    return Severity(dict(zip(names, weights.tolist())), thresholds.tolist())


def _known_terms(model: Severity) -> Memo:
    return Memo(lambda word: tuple(t for t in _terms(word) if t in model.weights), REMEMBERED)


def grade_documents(docs: DataFrame, model: Severity) -> DataFrame:
    """Expected severity and probability of any toxicity for each row of ``docs`` (doc_id, text); null text is empty."""

    def score(batches):
        terms = _known_terms(model)
        for batch in small_batches(batches):
            above = model.above(texts_of(batch["text"]), terms)
            yield pa.record_batch([batch["doc_id"], pa.array(above.sum(1)), pa.array(above[:, 0]), pa.array(above[:, 0] >= 0.5)], names=["doc_id", "severity", "p_toxic", "toxic"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, severity double, p_toxic double, toxic boolean")


def drop_toxic(docs: DataFrame, model: Severity) -> DataFrame:
    """The rows of ``docs`` that are more likely clean than toxic, with all their columns."""

    def chooser():
        forget_encoders()
        terms = _known_terms(model)
        return lambda text: model.above(texts_of(text), terms)[:, 0] < 0.5

    return keep_rows(docs, ["text"], chooser)


def graded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Severity of every row of ``documents``, learned from ``labels``."""
    docs = read_table(spark, sf_dir, "documents")
    return grade_documents(docs, train_severity(docs, read_table(spark, sf_dir, "labels")))
