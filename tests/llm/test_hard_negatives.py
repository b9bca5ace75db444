"""Hard negatives against brute force on small made-up tables."""

from __future__ import annotations

import math

import numpy as np
import pytest

from twinledger.llm import hard_negatives
from twinledger.llm.nearest import integer_vectors

SCHEMA = "vec_id long, label int, embedding array<float>, score string, bin int, anchor_id long"
ODD = [[math.nan, 1.0], [None, 1.0], [math.inf, 1.0], None, []]


def mined(spark, rows):
    table = spark.createDataFrame([(*row, "kept", 0, 0) for row in rows], SCHEMA)
    return hard_negatives.hard_negatives(integer_vectors(table, 256, "label"), "vec_id % 10 = 0").collect()


def brute_force(rows):
    rows = [(k, label, np.floor(256 * np.array(v, "f8"))) for k, label, v in rows if None not in (k, label) and v and None not in v and np.isfinite(v).all()]
    found = []
    for anchor, own, vector in rows:
        if anchor % 10:
            continue
        scored = sorted((-int(vector @ v), k, label) for k, label, v in rows if k != anchor and len(v) == len(vector))
        for p, positive, _ in [row for row in scored if row[2] == own][:5]:
            fits = [(n, k) for n, k, label in scored if label != own and 50 * -p <= 100 * -n <= 95 * -p][:3]
            found += [(anchor, positive, rank, k, -p, -n) for rank, (n, k) in enumerate(fits, 1)]
    return sorted(found)


@pytest.fixture(scope="module")
def table():
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(9, 12)) * 3
    points = centres[draw.integers(0, 9, 500)] + draw.normal(size=(500, 12)) * draw.choice([0.05, 0.5], (500, 1))
    points = np.concatenate([points, np.repeat(points[:1], 200, 0), -points[:3], np.zeros((1, 12))]).astype("f4")
    labels = draw.integers(0, 3, len(points))
    return [(k, int(label), [float(x) for x in p]) for k, (label, p) in enumerate(zip(labels, points))]


@pytest.mark.parametrize(("block", "asked"), [(8_192, 2_048), (40, 7)])
def test_equals_brute_force(spark, table, monkeypatch, block, asked):
    monkeypatch.setattr(hard_negatives, "BLOCK", block)
    monkeypatch.setattr(hard_negatives, "ASKED", asked)
    odd = [(10_000 + 10 * k, 0, v) for k, v in enumerate(ODD)] + [(None, 0, table[0][2]), (20_000, None, table[0][2])]
    short = [(30_000 + k, k % 2, [1.0, k / 8]) for k in range(12)]
    rows = table + odd + short
    assert sorted(map(tuple, mined(spark, rows))) == brute_force(rows)


def test_far_bins_are_skipped():
    draw = np.random.default_rng(5)
    near, far = draw.normal(size=(300, 8)) + 40, draw.normal(size=(300, 8)) - 40
    points = np.concatenate([near, far])
    index = hard_negatives.MultiIndex(points, 600)
    first, second, *reach = index.place(points)
    cells = {}
    for a, b, x, y in zip(first, second, *reach):
        old = cells.get((a, b), {"first": a, "second": b, "first_reach": 0, "second_reach": 0, "rows": 0})
        cells[a, b] = old | {"first_reach": max(x, old["first_reach"]), "second_reach": max(y, old["second_reach"]), "rows": old["rows"] + 1}
    index.fill([cells[key] for key in sorted(cells)])
    bound = index.half_bounds(near[:1])
    cell_bounds = {(a, b): bound[0][0, a] + bound[1][0, b] for a, b in cells}
    for a, b, score in zip(first, second, points @ near[0]):
        assert score <= cell_bounds[a, b]
    assert min(points[:300] @ near[0]) > max(cell_bounds[a, b] for a, b in zip(first[300:], second[300:]))


def test_repeated_ids_give_one_anchor(spark):
    rows = [(0, 0, [1.0, 0.0])] * 2 + [(1, 0, [1.0, 0.0]), (2, 1, [0.9, 0.0])]
    assert [tuple(row) for row in mined(spark, rows)] == [(0, 1, 1, 2, 65536, 58880)]


def test_empty_table_and_single_label(spark):
    assert mined(spark, []) == []
    assert mined(spark, [(k, 0, [1.0, 2.0]) for k in range(20)]) == []
