"""Log probabilities of texts under a small causal self-attention model over subword ids.

The model is class based: attention over the subwords before gives the class
of the next one, and the corpus counts give the subword within its class.
Frequent subwords are classes of their own.  The counts cover all training
text; the weights are trained in every partition on all its windows, from one
start, and averaged, so the work on both grows with the text.

Long texts are read in overlapping windows; each window scores only its last
positions, so every token is scored once, with at least ``WINDOW - STEP``
tokens of context.

Beside the score stands a base: the log probability of the text's words under
add-one smoothed counts of the training words.
"""

from __future__ import annotations

import math
import os
from collections import Counter
from dataclasses import dataclass
from hashlib import sha256
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinledger.llm.subwords import encoder, forget_encoders
from twinledger.llm.tables import read_table, texts_of, written

WINDOW, STEP, WIDTH = 32, 24, 16
#: Output classes, and how many of them are single subwords; subwords with an embedding of their own.
CLASSES, SINGLE, EMBEDDED = 64, 48, 2_048
#: Words whose counts are looked up in the tasks; all others are joined.
FREQUENT = 100_000


def is_held_out(doc_id: int | None) -> bool:
    """Whether a document takes no part in training: crc32 of its id as text leaves 2 when divided by 7."""
    return doc_id is not None and crc32(str(doc_id).encode()) % 7 == 2


def words_of(text: str) -> list[bytes]:
    """The words of ``text`` between ASCII white space, A-Z in lower case; very long ones by digest."""
    return [word if len(word) <= 64 else b" " + sha256(word).hexdigest().encode() for word in text.encode("utf-8", "surrogatepass").lower().split()]


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` and ``n`` in the training documents of ``docs``; the empty word is the end of a text."""

    def rows(counts):
        words = list(counts)
        for at in range(0, len(words), 100_000):
            part = words[at : at + 100_000]
            yield pa.record_batch([pa.array(part, pa.binary()), pa.array([counts[w] for w in part], pa.int64())], names=["word", "n"])

    def count(batches):
        counts = Counter()
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), texts_of(batch["text"])):
                if not is_held_out(doc_id):
                    counts.update(words_of(text))
                    counts[b""] += 1
                if len(counts) > 1_000_000:
                    yield from rows(counts)
                    counts = Counter()
        yield from rows(counts)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def encode_rows(docs: DataFrame, tokenizer: str, frequent) -> DataFrame:
    """A numbered row per document with its subword ids, the sums over its frequent words, and its other words.

    ``frequent`` is a broadcast dict of words and log10(count + 1).
    """
    names = ["row", "doc_id", "held_out", "n_tokens", "n_known", "logs", "words", "counts", "ids"]

    def encode(batches):
        row, known, encode_text = TaskContext.get().partitionId() << 40, frequent.value, encoder(tokenizer).encode
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part, found = batch.slice(at, 1000), []
                for doc_id, text in zip(part["doc_id"].to_pylist(), texts_of(part["text"])):
                    words = [*words_of(text), b""]
                    logs = [known[w] for w in words if w in known]
                    others = Counter(w for w in words if w not in known) if len(logs) < len(words) else {}
                    ids = np.frombuffer(encode_text(text), dtype="<i4")
                    found.append((row, doc_id, is_held_out(doc_id), len(words), len(logs), math.fsum(logs), list(others), list(others.values()), ids))
                    row += 1
                if found:
                    kinds = [pa.int64(), pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.float64(), pa.list_(pa.binary()), pa.list_(pa.int64()), pa.list_(pa.int32())]
                    yield pa.record_batch([pa.array(column, kind) for column, kind in zip(zip(*found), kinds)], names=names)

    schema = "row long, doc_id long, held_out boolean, n_tokens long, n_known long, logs double, words array<binary>, counts array<long>, ids array<int>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, schema)


def ids_of(column: pa.Array) -> list[np.ndarray]:
    """The ids of each row of a list column."""
    ends, values = column.offsets.to_numpy().tolist(), column.values.to_numpy(zero_copy_only=False)
    return [values[a:b] for a, b in zip(ends, ends[1:])]


@dataclass
class Classes:
    """How subwords are read and written: embedding and class of each id, and its log probability within the class.

    The last id is the end of a text, which also stands before its beginning.
    """

    embedded: np.ndarray
    group: np.ndarray
    within: np.ndarray
    prior: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> Classes:
        rank = np.empty(len(counts), dtype=np.int64)
        rank[np.argsort(-counts, kind="stable")] = np.arange(len(counts))
        # Subwords that share a class: bands of rank that double in width.
        band = SINGLE + np.minimum(np.log2(np.maximum(rank / SINGLE, 1)) * 1.6, CLASSES - SINGLE - 1).astype(np.int64)
        group = np.where(rank < SINGLE, rank, band)
        smooth = counts + 1.0
        total = np.bincount(group, smooth, CLASSES)
        return cls(np.minimum(rank, EMBEDDED - 1).astype(np.int32), group.astype(np.int32), np.log(smooth / total[group]).astype("f4"), np.log(np.maximum(total, 1e-3) / total.sum()).astype("f4"))


def windows(texts: list[np.ndarray], end: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Inputs (WINDOW ids) and targets (the STEP ids to score, -1 beyond the end) of each window, and its text."""
    counts = np.array([-(-(len(ids) + 1) // STEP) for ids in texts], dtype=np.int64)
    lead = WINDOW - STEP + 1
    size = counts * STEP + lead
    begin = np.cumsum(size) - size
    flat = np.full(int(size.sum()), -1, dtype=np.int32)
    for ids, at in zip(texts, begin.tolist()):
        flat[at : at + lead] = end
        flat[at + lead : at + lead + len(ids)] = ids
        flat[at + lead + len(ids)] = end
    text = np.repeat(np.arange(len(texts)), counts)
    number = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    start = begin[text] + number * STEP
    read = flat[start[:, None] + np.arange(WINDOW)]
    return np.where(read < 0, end, read), flat[start[:, None] + np.arange(WINDOW - STEP + 1, WINDOW + 1)], text


SHAPES = {"embedding": (EMBEDDED, WIDTH), "place": (WINDOW, WIDTH), "query": (WIDTH, WIDTH), "key": (WIDTH, WIDTH), "value": (WIDTH, WIDTH), "own": (WIDTH, CLASSES), "seen": (WIDTH, CLASSES), "bias": (CLASSES,)}
#: Which positions each scored one attends to: itself and those before.
_BEFORE = (np.arange(WINDOW) <= np.arange(WINDOW - STEP, WINDOW)[:, None]).astype("f4")
#: The places of each embedding's values among all.
_PLACES = np.arange(EMBEDDED * WIDTH).reshape(EMBEDDED, WIDTH)


def start_weights(classes: Classes) -> dict[str, np.ndarray]:
    """Small random weights, the same everywhere, with the classes' frequencies as bias."""
    draw = np.random.default_rng(12)
    weights = {name: (draw.normal(size=shape) * 0.2).astype("f4") for name, shape in SHAPES.items()}
    return weights | {"bias": classes.prior.copy()}


def _exp(x: np.ndarray, there: np.ndarray | None = None) -> np.ndarray:
    """exp(x) where ``there`` is 1, else 0; in place, and up to a factor for each row, which keeps large values finite."""
    if x.size and max(x.max(), -x.min()) > 60:
        if there is not None:
            x[:, there == 0] = -np.inf
        x -= x.max(-1, keepdims=True)
    np.exp(x, out=x)
    if there is not None:
        x *= there
    return x


def _row_sums(x: np.ndarray) -> np.ndarray:
    """Sums over the last axis, which stays; a product is much faster than ``sum`` for short rows."""
    return (x.reshape(-1, x.shape[-1]) @ np.ones(x.shape[-1], x.dtype)).reshape(*x.shape[:-1], 1)


def _joined(w: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The weights that are applied together: query (scaled), key and value; own and seen."""
    return np.hstack([w["query"] * np.float32(WIDTH**-0.5), w["key"], w["value"]]), np.vstack([w["own"], w["seen"]])


def forward(w: dict[str, np.ndarray], inputs: np.ndarray) -> tuple:
    """Class probabilities at the last STEP positions of each window (ids by embedding), and what led to them."""
    p, led = odds(w, inputs)
    p /= _row_sums(p)
    return p, led


def odds(w: dict[str, np.ndarray], inputs: np.ndarray) -> tuple:
    """As ``forward``, with class probabilities up to a factor for each position."""
    read, write = _joined(w)
    x = w["embedding"].take(inputs, axis=0)
    x += w["place"]
    mixed = (x.reshape(-1, WIDTH) @ read).reshape(len(x), WINDOW, 3 * WIDTH)
    query, key, value = mixed[:, WINDOW - STEP :, :WIDTH], mixed[..., WIDTH : 2 * WIDTH], mixed[..., 2 * WIDTH :]
    attention = _exp(query @ key.transpose(0, 2, 1), _BEFORE)
    attention /= _row_sums(attention)
    hidden = np.concatenate([x[:, WINDOW - STEP :], attention @ value], axis=2)
    p = hidden.reshape(-1, 2 * WIDTH) @ write
    p += w["bias"]
    return _exp(p).reshape(len(x), STEP, CLASSES), (x, query, key, value, attention, hidden)


def gradients(w: dict[str, np.ndarray], inputs: np.ndarray, targets: np.ndarray) -> dict[str, np.ndarray]:
    """Gradients of the mean negative log probability of the target classes (-1: not scored)."""
    p, (x, query, key, value, attention, hidden) = forward(w, inputs)
    read, write = _joined(w)
    goal, d = targets.reshape(-1), p.reshape(-1, CLASSES)
    scored = np.flatnonzero(goal >= 0)
    d[goal < 0] = 0
    d[scored, goal[scored]] -= 1
    d /= max(len(scored), 1)
    d_hidden = (d @ write.T).reshape(hidden.shape)
    d_seen = d_hidden[..., WIDTH:]
    d_scores = d_seen @ value.transpose(0, 2, 1)
    d_scores -= _row_sums(d_seen * hidden[..., WIDTH:])
    d_scores *= attention
    d_mixed = np.zeros((len(x), WINDOW, 3 * WIDTH), x.dtype)
    d_mixed[:, WINDOW - STEP :, :WIDTH] = d_scores @ key
    d_mixed[..., WIDTH : 2 * WIDTH] = d_scores.transpose(0, 2, 1) @ query
    d_mixed[..., 2 * WIDTH :] = attention.transpose(0, 2, 1) @ d_seen
    d_x = (d_mixed.reshape(-1, 3 * WIDTH) @ read.T).reshape(x.shape)
    d_x[:, WINDOW - STEP :] += d_hidden[..., :WIDTH]
    places = _PLACES.take(inputs, axis=0)
    d_read, d_write = (x.transpose(0, 2, 1) @ d_mixed).sum(0), (hidden.transpose(0, 2, 1) @ p).sum(0)
    return {
        "embedding": np.bincount(places.reshape(-1), d_x.reshape(-1), EMBEDDED * WIDTH).reshape(EMBEDDED, WIDTH), "place": d_x.sum(0),
        "query": d_read[:, :WIDTH] * np.float32(WIDTH**-0.5), "key": d_read[:, WIDTH : 2 * WIDTH], "value": d_read[:, 2 * WIDTH :],
        "own": d_write[:WIDTH], "seen": d_write[WIDTH:], "bias": d.sum(0),
    }


def train(w: dict[str, np.ndarray], inputs: np.ndarray, targets: np.ndarray, state: dict, batch: int = 64, rate: float = 0.01) -> None:
    """One pass of Adam over the windows, in place."""
    values = np.concatenate([w[name].reshape(-1) for name in SHAPES])
    ends = np.cumsum([math.prod(shape) for shape in SHAPES.values()])[:-1]
    now = {name: part.reshape(shape) for (name, shape), part in zip(SHAPES.items(), np.split(values, ends))}
    # In doubles, as small squares would be subnormal in single precision, which is slow.
    mean, square = state.setdefault("mean", np.zeros(len(values))), state.setdefault("square", np.zeros(len(values)))
    for at in range(0, len(inputs), batch):
        state["step"] = step = state.get("step", 0) + 1
        found = gradients(now, inputs[at : at + batch], targets[at : at + batch])
        g = np.concatenate([found[name].reshape(-1) for name in SHAPES], dtype="f8")
        mean *= 0.9
        mean += 0.1 * g
        g *= g
        g *= 0.01
        square *= 0.99
        square += g
        change = np.sqrt(square)
        change *= (1 - 0.99**step) ** -0.5
        change += 1e-8
        np.divide(mean, change, out=change)
        change *= rate / (1 - 0.9**step)
        values -= change.astype(values.dtype)
    for name in SHAPES:
        w[name][...] = now[name]


def train_everywhere(rows: DataFrame, classes) -> dict[str, np.ndarray]:
    """Weights averaged over the partitions of ``rows`` (held_out, ids), by the windows each has trained on."""

    def fit(batches):
        forget_encoders()
        own, draw = classes.value, np.random.default_rng(TaskContext.get().partitionId())
        w, state, n, end = start_weights(own), {}, 0, len(own.group) - 1
        for batch in batches:
            texts = ids_of(batch["ids"])
            for at in range(0, len(texts), 500):
                inputs, targets, _ = windows(texts[at : at + 500], end)
                order = draw.permutation(len(inputs))
                goal = targets[order]
                train(w, own.embedded[inputs[order]], np.where(goal < 0, -1, own.group[goal]), state)
                n += len(order)
        if n:
            values = np.concatenate([w[name].reshape(-1) for name in SHAPES]).astype("f8")
            yield pa.record_batch([pa.array(np.arange(len(values), dtype="i4")), pa.array(values * n), pa.array(np.full(len(values), n, "i8"))], names=["place", "weighted", "n"])

    fitted = rows.where(~F.col("held_out")).select("ids").mapInArrow(fit, "place int, weighted double, n long")
    mean = fitted.groupBy("place").agg((F.sum("weighted") / F.sum("n")).alias("value")).toPandas().sort_values("place")["value"].to_numpy()
    if not len(mean):
        return start_weights(classes.value)
    ends = np.cumsum([math.prod(shape) for shape in SHAPES.values()])[:-1]
    return {name: part.reshape(shape).astype("f4") for (name, shape), part in zip(SHAPES.items(), np.split(mean, ends))}


def text_scores(w: dict[str, np.ndarray], classes: Classes, texts: list[np.ndarray], batch: int = 64) -> np.ndarray:
    """The log10 probability of each text, its end included."""
    inputs, targets, text = windows(texts, len(classes.group) - 1)
    sums = np.zeros(len(inputs))
    for at in range(0, len(inputs), batch):
        goal = targets[at : at + batch]
        p, _ = odds(w, classes.embedded[inputs[at : at + batch]])
        of_class = p.reshape(-1)[classes.group[goal] + np.arange(goal.size).reshape(goal.shape) * CLASSES] / _row_sums(p)[..., 0]
        sums[at : at + batch] = ((np.log(np.maximum(of_class, 1e-30)) + classes.within[goal]) * (goal >= 0)).sum(1, dtype="f8")
    return np.bincount(text, sums, len(texts)) / math.log(10)


def score_texts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Scores of every text of ``docs`` (doc_id, text), learned from those that are not held out.

    Null text is empty and has only its end.  Rows without doc_id are trained on.
    """
    spark = docs.sparkSession
    words = written(spark, count_words(docs), "word-counts")
    total = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("distinct")).first()
    top = words.orderBy(F.desc("n"), "word").limit(FREQUENT).collect()
    frequent = spark.sparkContext.broadcast({bytes(row.word): math.log10(row.n + 1) for row in top})
    rows = written(spark, encode_rows(docs, tokenizer, frequent), "subwords")

    def count(batches):
        for batch in batches:
            ids, n = np.unique(batch["ids"].flatten().to_numpy(), return_counts=True)
            yield pa.record_batch([pa.array(ids), pa.array(n.astype("i8"))], names=["id", "n"])
            yield pa.record_batch([pa.array([-1], pa.int32()), pa.array([batch.num_rows])], names=["id", "n"])

    seen = rows.where(~F.col("held_out")).select("ids").mapInArrow(count, "id int, n long").groupBy("id").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(encoder(tokenizer).tokenizer.get_vocab_size() + 1)
    for row in seen:
        counts[row.id] = row.n  # -1, the last, is the end of a text
    classes = spark.sparkContext.broadcast(Classes.from_counts(counts))
    weights = spark.sparkContext.broadcast(train_everywhere(rows, classes))

    def score(batches):
        for batch in batches:
            texts = ids_of(batch["ids"])
            scores = [text_scores(weights.value, classes.value, texts[at : at + 500]) for at in range(0, len(texts), 500)]
            yield pa.record_batch([batch["row"], pa.array(np.concatenate(scores) if scores else np.zeros(0))], names=["row", "score"])

    scores = rows.select("row", "ids").mapInArrow(score, "row long, score double")
    others = rows.select("row", F.explode(F.arrays_zip("words", "counts")).alias("w")).select("row", F.col("w.words").alias("word"), F.col("w.counts").alias("times"))
    others = others.join(words, "word").groupBy("row").agg(F.sum("times").alias("more_known"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("more_logs"))
    joined = rows.drop("ids", "words", "counts").join(others, "row", "left").join(scores, "row")
    base = F.col("logs") + F.coalesce("more_logs", F.lit(0.0)) - F.col("n_tokens") * math.log10(total.n + total.distinct + 1)
    known = F.col("n_known") + F.coalesce("more_known", F.lit(0))
    return joined.select("doc_id", "held_out", "n_tokens", known.alias("n_known"), F.lit(total.n).cast("long").alias("train_tokens"), base.alias("base_score"), "score")


def scored_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Base and model scores of every text of ``documents``."""
    return score_texts(read_table(spark, sf_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
