"""Near copies against planted groups and the weighted similarity computed in full."""

from __future__ import annotations

import random
from hashlib import md5

import numpy as np
from pyspark.sql import functions as F

from tests.llm.rows import DOCUMENT, documents
from twinledger.llm import near_copies


def made_up(draw, n):
    return ["".join(draw.choices("abcdefghijk", k=6)) for _ in range(n)]


def corpus(monkeypatch=None):
    """Distinct texts, then exact copies, near copies of one text, and texts that only share a passage."""
    draw = random.Random(9)
    texts = [" ".join(made_up(draw, 150)) for _ in range(60)]
    copies = [texts[3]] * 30
    base, near = made_up(draw, 200), []
    for _ in range(80):
        words = list(base)
        for k in draw.sample(range(200), 2):
            words[k] = made_up(draw, 1)[0]
        near.append(" ".join(words))
    passage = " ".join(made_up(draw, 50))
    shared = [" ".join([*made_up(draw, 100), passage, *made_up(draw, 100)]) for _ in range(40)]
    return texts, copies, near, shared


def test_planted_groups(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "PAIRED", 4)
    texts, copies, near, shared = corpus()
    blank = [None, "", " \n"]
    docs = documents(spark, [*texts, *copies, *near, *shared, *blank, "two words", "two  Words"])
    got = {row.doc_id: row.class_id for row in near_copies.near_copy_classes(docs).collect()}
    n, m = len(texts), len(texts) + len(copies)
    assert {got[k] for k in range(n, m)} == {got[3]}
    assert len({got[k] for k in range(m, m + len(near))}) == 1
    assert len({got[k] for k in range(n)} | {got[k] for k in range(m + len(near), m + len(near) + len(shared))}) == n + len(shared)
    end = m + len(near) + len(shared)
    assert [got[end + k] for k in range(3)] == [None] * 3 and got[end + 3] == got[end + 4] is not None
    kept = near_copies.drop_near_copies(docs.union(docs.where("doc_id < 5")))
    assert kept.columns == docs.columns
    ids = sorted(row.doc_id for row in kept.collect())
    assert ids == sorted([*range(n), m, *range(m + len(near), end + 4)])


def weights_of(texts):
    """The weights of all shingles of ``texts``, counted in one place."""
    found, held = np.unique(np.concatenate([near_copies.shingles(text)[0] for text in set(texts)]), return_counts=True)
    return near_copies.Weights(found, held, len(set(texts)))


def test_each_shingle_is_weighted_by_the_texts_that_hold_it(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "RUN", 4_000)  # so that texts are counted in many runs
    texts, copies, near, shared = corpus()
    texts = [*texts, *copies, *near, *shared]
    rows, n = near_copies.sketches(documents(spark, [*texts, None, "", " "]))
    rows, expected = {row.digest: row for row in rows.collect()}, weights_of(texts)
    assert n == len(set(texts)) and len(rows) == n + 2
    for text in set(texts):
        row = rows[md5(text.encode()).hexdigest()]
        found, counts = near_copies.shingles(text)
        assert np.allclose(counts * near_copies.inverse_frequency(np.array(row.held), n), expected.of(text)[1])
        assert row.draws == near_copies.draws(text, expected).tolist()
    assert len({held for row in rows.values() for held in row.held}) > 5
    assert [row.draws for row in near_copies.sketches(documents(spark, ["", " "]))[0].collect()] == [[], []]


def pairs_on_a_template(spark, others, pairs):
    """The classes of texts that share most words, and those of ``pairs`` among them that also share most others."""
    draw = random.Random(5)
    template = made_up(draw, 230)
    texts = [" ".join(template + made_up(draw, 16)) for _ in range(others)]
    for _ in range(pairs):
        own = made_up(draw, 12)
        texts += [" ".join(template + own + made_up(draw, 4)) for _ in range(2)]
    weights = weights_of(texts)
    first, second, last = (weights.of(text) for text in (texts[0], texts[-2], texts[-1]))
    assert near_copies.similarity(first, last) < near_copies.SIMILAR < near_copies.similarity(second, last)
    found = {row.doc_id: row.class_id for row in near_copies.near_copy_classes(documents(spark, texts)).collect()}
    return [found[k] for k in range(others)], [(found[k], found[k + 1]) for k in range(others, len(texts), 2)]


def test_pairs_among_many_texts_on_one_template(spark):
    others, pairs = pairs_on_a_template(spark, 500, 30)
    assert all(a == b for a, b in pairs)
    assert len({*others, *(a for a, _ in pairs)}) == len(others) + len(pairs)


def test_pairs_meet_across_the_blocks_of_a_group(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "BLOCK", 4)
    _, pairs = pairs_on_a_template(spark, 100, 10)
    assert all(a == b for a, b in pairs)


def test_draws_agree_as_often_as_texts_are_similar():
    draw, weights = random.Random(2), near_copies.Weights([])
    same = total = expected = 0
    for _ in range(150):
        words = made_up(draw, 120)
        other = words[: 120 - 12] + made_up(draw, 12)
        a, b = " ".join(words), " ".join(other)
        same += (near_copies.draws(a, weights) == near_copies.draws(b, weights)).sum()
        total += near_copies.BANDS * near_copies.DRAWS
        expected += near_copies.similarity(weights.of(a), weights.of(b))
    assert abs(same / total - expected / 150) < 0.03


def test_spanning_tree_joins_all_that_agree():
    draw = np.random.default_rng(3)
    n = near_copies.BANDS * near_copies.DRAWS
    drawn = np.repeat(draw.integers(0, 1 << 30, (n, 2)), 50, axis=1)  # two groups of 50 texts
    drawn[:2] = draw.integers(0, 1 << 30, (2, 100))
    left, right = near_copies.spanning_tree(drawn)
    assert len(left) == 98 and all((a < 50) == (b < 50) for a, b in zip(left, right))
    assert sorted({*left, *right}) == list(range(100))
    assert max(np.bincount(left + right)) < 25


def test_columns_of_any_name(spark):
    docs = documents(spark, ["one text of a few words"] * 2 + ["another text of a few words"])
    for name in ("digest", "no_id", "id_or_0", "class_id", "rows", "kept", "row"):
        docs = docs.withColumn(name, F.lit("x"))
    kept = near_copies.drop_near_copies(docs)
    assert kept.columns == docs.columns and sorted(row.doc_id for row in kept.collect()) == [0, 2]


def test_empty_table_and_null_ids(spark):
    assert near_copies.drop_near_copies(spark.createDataFrame([], DOCUMENT)).count() == 0
    rows = [(None, "one text of a few words", "en", "made-up", 1)] * 3 + [(7, "one text of a few words", None, None, None)]
    kept = near_copies.drop_near_copies(spark.createDataFrame(rows, DOCUMENT)).collect()
    assert [row.doc_id for row in kept] == [7]
