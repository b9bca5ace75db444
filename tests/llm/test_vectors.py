"""Vector search and near copies of vectors against brute force on small made-up tables."""

from __future__ import annotations

import math

import numpy as np
import pytest

from twinledger.llm import embedding_copies, nearest
from twinledger.llm.components import components

SCHEMA = "vec_id long, embedding array<float>, label int, score string"
ODD = [[math.nan, 1.0], [None, 1.0], [0.0, 0.0], [math.inf, 1.0], None, []]


@pytest.fixture(scope="module")
def table():
    draw = np.random.default_rng(8)
    centres = draw.normal(size=(12, 16))
    points = centres[draw.integers(0, 12, 900)] + draw.normal(size=(900, 16)) * draw.choice([0.05, 0.25, 1.0], (900, 1))
    points = np.concatenate([points, np.repeat(points[:1], 40, 0), -points[5:6]]).astype("f4")
    return [(k, [float(x) for x in p], 0, "kept") for k, p in enumerate(points)]


def test_top_products(spark, table):
    rows = table + [(10_000 + 100 * k, v, 0, "kept") for k, v in enumerate(ODD)]
    whole = nearest.integer_vectors(spark.createDataFrame(rows, SCHEMA))
    got = nearest.top_products(whole, "vec_id % 100 = 0", block=200, query_block=4).collect()
    ints = {k: np.floor(1024 * np.array(v, dtype="f8")) for k, v, *_ in rows if v and None not in v and np.isfinite(v).all()}
    want = set()
    for q in (k for k in ints if k % 100 == 0):
        ranked = sorted((-int(ints[q] @ v), k) for k, v in ints.items() if k != q and len(v) == len(ints[q]))[:10]
        want |= {(q, rank, k, -score) for rank, (score, k) in enumerate(ranked, 1)}
    assert {tuple(row) for row in got} == want and len(got) == len(want)


@pytest.mark.parametrize("block", [embedding_copies.BLOCK, 200])
def test_embedding_classes(spark, table, block):
    rows = table + [(10_000 + k, v, 0, "kept") for k, v in enumerate(ODD)]
    got = {row.vec_id: row for row in embedding_copies.embedding_classes(spark.createDataFrame(rows, SCHEMA), block=block).collect()}
    points = np.array([v for _, v, *_ in table], dtype="f8")
    unit = points / np.sqrt((points**2).sum(1))[:, None]
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    label = np.arange(len(points))
    for _ in range(len(points)):
        label = np.minimum(label, np.where(linked, label[None], len(points)).min(1))
    assert len(got) == len(rows)
    for k in range(len(points)):
        assert (got[k].n_links, got[k].component_id, got[k].kept) == (linked[k].sum(), label[k], label[k] == k)
    assert all((got[10_000 + k].n_links, got[10_000 + k].kept) == (0, True) for k in range(len(ODD)))


def test_vectors_without_links_leave_no_rows(spark):
    points = np.random.default_rng(3).normal(size=(500, 64))
    rows = [(k, [float(x) for x in p], 0, "kept") for k, p in enumerate(points)]
    nodes = embedding_copies.unit_vectors(spark.createDataFrame(rows, SCHEMA).select("vec_id", "embedding"))
    assert nodes.count() == 500 and embedding_copies.linked_nodes(nodes, 0.95).count() == 0


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert embedding_copies.embedding_classes(none).count() == 0
    assert nearest.top_products(nearest.integer_vectors(none), "true").count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 160)] + [(200, 200), (301, 300), (301, 300)]
    got = {row.node: row.component for row in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {k: 0 for k in range(1, 41)} | {k: 100 for k in range(101, 160)} | {301: 300}
