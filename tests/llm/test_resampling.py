"""Importance resampling against a plain count of joined words."""

from __future__ import annotations

import math
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import pytest

from tests.llm.rows import DOCUMENT, ODD_TEXTS, documents
from twinledger.llm import resampling

TARGET = ["the quick brown fox", "Quick, brown foxes; the END", None, ""]


def features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda letter: letter[0].lower(), text or ""))
    return words, Counter(crc32(" ".join(words[i : i + n]).encode()) % 10_000 for n in (1, 2, 3) for i in range(len(words) - n + 1))


def expected(rows, target, percent):
    source, wanted = (sum((features(text)[1] for text in texts), Counter()) for texts in ([text for _, text in rows], target))
    s_all, t_all = source.total(), wanted.total()
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * (s_all + 10_000) / ((source[b] + 1) * (t_all + 10_000)))) for b in range(10_000)]
    found = []
    for doc_id, text in rows:
        words, runs = features(text)
        weight = sum(gain[bucket] * n for bucket, n in runs.items())
        share = (int(sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        found.append((doc_id, runs.total(), weight, weight + math.floor(-1000 * math.log(-math.log(share))), len(words) >= 20))
    best = sorted((row for row in found if row[4]), key=lambda row: (-row[3], row[0]))
    ranks = {row[0]: rank for rank, row in enumerate(best[: percent * len(best) // 100], 1)}
    return {(*row[:4], ranks.get(row[0])) for row in found}


@pytest.mark.parametrize("slice_size", [1 << 20, 7])
def test_word_runs_cross_slices(monkeypatch, slice_size):
    monkeypatch.setattr(resampling, "SLICE", slice_size)
    for text in [*filter(None, ODD_TEXTS), "a b", "one two  three-four 5 six É é"]:
        found = list(resampling.word_runs(text))
        words, runs = features(text)
        assert sum(n for n, _ in found) == len(words)
        assert Counter(hash % 10_000 for _, hashes in found for hash in hashes) == runs


def test_draws_like_a_plain_count(spark):
    texts = ODD_TEXTS + [" ".join(f"w{i * j % 13}" if i % 3 else "the quick brown fox"[: j % 20 + 1] for j in range(i)) for i in range(90)]
    docs = documents(spark, texts)
    got = resampling.resample(docs, spark.createDataFrame([(text,) for text in TARGET], "text string"), percent=30).collect()
    assert {tuple(row) for row in got} == expected(list(enumerate(texts)), TARGET, 30)
    assert len(got) == len(texts)


def test_rows_without_an_id_are_not_drawn(spark):
    long_text = "the quick brown fox " * 6
    docs = spark.createDataFrame([(None, long_text)] * 3 + [(7, long_text)] * 2, "doc_id long, text string")
    got = resampling.resample(docs, docs, percent=50).collect()
    assert [(row.doc_id, row["rank"]) for row in sorted(got, key=lambda row: (row.doc_id or 0, row["rank"] or 9))] == [(None, None)] * 3 + [(7, 1), (7, None)]


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCUMENT)
    assert resampling.resample(none, none).count() == 0
    assert resampling.resample(documents(spark, ["a b"]), none).count() == 1
