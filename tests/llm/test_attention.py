"""The attention model: exact gradients, every token scored once, base scores by brute force, better on held-out text."""

from __future__ import annotations

import math
import os
import random
from collections import Counter

import numpy as np

from tests.llm.rows import DOCUMENT, ODD_TEXTS, documents
from twinledger.llm import attention as model

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_windows_score_each_token_once():
    texts = [np.arange(n, dtype="i4") for n in (0, 1, 23, 24, 100)]
    inputs, targets, text = model.windows(texts, 999)
    for k, ids in enumerate(texts):
        goal = targets[text == k].reshape(-1)
        assert goal[goal >= 0].tolist() == [*ids.tolist(), 999]
    # A target follows the last input before it.
    assert inputs[text == 4][1, model.WINDOW - model.STEP :].tolist() == list(range(23, 47))


def test_gradients_equal_differences():
    draw = np.random.default_rng(1)
    classes = model.Classes.from_counts(draw.integers(0, 50, 3000).astype(float))
    w = {name: value.astype("f8") for name, value in model.start_weights(classes).items()}
    inputs = draw.integers(0, 40, (3, model.WINDOW))
    targets = draw.integers(-1, model.CLASSES, (3, model.STEP))
    there = targets >= 0

    def loss():
        p, _ = model.forward(w, inputs)
        return -np.log(np.take_along_axis(p, targets[..., None], 2)[..., 0][there]).mean()

    found = model.gradients(w, inputs, targets)
    for name in model.SHAPES:
        place = np.unravel_index(np.abs(found[name]).argmax(), found[name].shape)
        value, w[name][place] = w[name][place], w[name][place] + 1e-5
        up, w[name][place] = loss(), value - 1e-5
        down, w[name][place] = loss(), value
        assert math.isclose((up - down) / 2e-5, found[name][place], rel_tol=1e-3)


def test_scores(spark, monkeypatch):
    draw = random.Random(6)
    words = ["".join(draw.choices("abcdefgh", k=4)) for _ in range(60)]
    texts = [" ".join(draw.choices(words, k=40)) for _ in range(300)] + ODD_TEXTS
    monkeypatch.setattr(model, "FREQUENT", 10)
    rows = {row.doc_id: row for row in model.score_texts(documents(spark, texts), TOKENIZER).collect()}
    held = {k for k in rows if rows[k].held_out}
    assert 20 < len(held) < 80
    tokens = {k: (text or "").encode().lower().split() + [None] for k, text in enumerate(texts)}
    counts = Counter(w for k in tokens if k not in held for w in tokens[k])
    total = sum(counts.values())
    for k, row in rows.items():
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(tokens[k]), sum(w in counts for w in tokens[k]), total)
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in tokens[k])
        assert math.isclose(row.base_score, base, rel_tol=1e-9) and row.score < 0


def test_training_lowers_the_loss_on_new_windows():
    draw = np.random.default_rng(3)
    text = lambda n: (np.arange(n) * 7 + draw.integers(0, 30)) % 30  # each id follows from the one before
    texts = [text(300).astype("i4") for _ in range(60)]
    classes = model.Classes.from_counts(np.bincount(np.concatenate(texts), minlength=101).astype(float))
    w = model.start_weights(classes)
    before = model.text_scores(w, classes, texts[50:]).sum()
    inputs, targets, _ = model.windows(texts[:50], 100)
    state = {}
    for _ in range(12):
        model.train(w, classes.embedded[inputs], np.where(targets < 0, -1, classes.group[targets]), state)
    assert model.text_scores(w, classes, texts[50:]).sum() > 0.8 * before


def test_weights_are_trained_on_all_windows(spark):
    draw = np.random.default_rng(4)
    texts = [draw.integers(0, 100, 200).astype("i4") for _ in range(40)]
    classes = model.Classes.from_counts(np.bincount(np.concatenate(texts), minlength=101).astype(float))
    rows = spark.createDataFrame([(False, ids.tolist()) for ids in texts], "held_out boolean, ids array<int>").coalesce(1)
    found = model.train_everywhere(rows, spark.sparkContext.broadcast(classes))
    inputs, targets, _ = model.windows(texts, 100)
    order, w = np.random.default_rng(0).permutation(len(inputs)), model.start_weights(classes)
    goal = targets[order]
    model.train(w, classes.embedded[inputs[order]], np.where(goal < 0, -1, classes.group[goal]), {})
    assert all(np.allclose(found[name], w[name], atol=1e-3) for name in model.SHAPES)


def test_empty_table(spark):
    assert model.score_texts(spark.createDataFrame([], DOCUMENT), TOKENIZER).count() == 0


def test_large_weights_give_finite_probabilities():
    classes = model.Classes.from_counts(np.arange(3000.0))
    w = {name: value * 40 for name, value in model.start_weights(classes).items()}
    inputs = np.random.default_rng(5).integers(0, 2048, (3, model.WINDOW))
    p, _ = model.forward(w, inputs)
    assert np.isfinite(p).all() and np.allclose(p.sum(-1), 1, atol=1e-4)
    # What comes after a position has no part in it.
    inputs[:, -1] = 7
    assert np.allclose(model.forward(w, inputs)[0][:, :-1], p[:, :-1], atol=1e-4)
