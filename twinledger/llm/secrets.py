"""Finding secrets in text through a trigram index.

From each rule's pattern follows which trigrams a text must hold for the rule
to match.  Each batch of documents is indexed by those trigrams (a posting
list of documents for each), the lists are intersected and united as the rule
asks, and only the remaining documents are searched.  A rule without mandatory
trigrams searches every document.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

# The standard library's own parser of patterns; its tree tells what a match must contain.
from re import _constants as ops
from re import _parser as parser

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinledger.llm.tables import read_table, record_batches, small_batches, texts_of


@dataclass(frozen=True)
class Rule:
    """A kind of secret: a pattern, and the least length of one of its groups."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


#: Spans of these three kinds count as the base result.
BASE = (
    Rule("assign", r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18),
    Rule("hex", r"[0-9a-f]{16,}"),
)
#: Public formats of keys and tokens that the base kinds can miss.
FORMATS = (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"),
    Rule("code_host", r"gh[opsur]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)
RULES = BASE + FORMATS

#: All of these must hold; each holds if any of its sets of trigrams is there in full.
Query = list[set[frozenset[str]]]
_MOST_STRINGS = 64


def _strings(op, arg) -> set[str] | None:
    """The lower-case strings that one element of a pattern can match, if they are few."""
    if op is ops.LITERAL:
        return {chr(arg).lower()}
    if op is ops.IN and len(arg) <= 4 and all(kind is ops.LITERAL for kind, _ in arg):
        return {chr(value).lower() for _, value in arg}
    if op is ops.SUBPATTERN:
        return _joined(arg[-1])
    if op is ops.BRANCH:
        parts = [_joined(part) for part in arg[1]]
        return None if None in parts else set().union(*parts)
    if op is ops.MAX_REPEAT and arg[1] == 1:
        found = _joined(arg[2])
        return found and found | ({""} if arg[0] == 0 else set())
    return None


def _joined(elements) -> set[str] | None:
    found = {""}
    for op, arg in elements:
        more = _strings(op, arg)
        if more is None or len(found) * len(more) > _MOST_STRINGS:
            return None
        found = {a + b for a in found for b in more}
    return found


def trigram_query(pattern: str) -> Query:
    """Trigrams (lower case) that every match of ``pattern`` holds; empty if there are none."""
    query: Query = []

    def settle(strings: set[str]) -> None:
        sets = {frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in strings}
        if sets and frozenset() not in sets:
            query.append(sets)

    def walk(elements) -> None:
        here = {""}
        for op, arg in elements:
            more = _strings(op, arg)
            if more is not None and len(here) * len(more) <= _MOST_STRINGS:
                here = {a + b for a in here for b in more}
                continue
            settle(here)
            here = more if more is not None else {""}
            if more is None and op is ops.SUBPATTERN:
                walk(arg[-1])
            elif more is None and op is ops.MAX_REPEAT and arg[0] > 0:
                walk(arg[2])
        settle(here)

    walk(parser.parse(pattern))
    return [sets for sets in query if all(len(t.encode()) == 3 for s in sets for t in s)]


_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class TrigramIndex:
    """Posting lists of a batch of texts for the trigrams that the rules ask for."""

    def __init__(self, rules: tuple[Rule, ...]):
        self.queries = {rule: trigram_query(rule.pattern) for rule in rules}
        self.numbers = {t: k for k, t in enumerate(sorted({t for q in self.queries.values() for sets in q for s in sets for t in s}), 1)}
        self.number_of = np.zeros(1 << 24, dtype=np.uint16)
        for trigram, number in self.numbers.items():
            self.number_of[int.from_bytes(trigram.encode(), "big")] = number

    def postings(self, texts: pa.Array, step: int = 1 << 20) -> np.ndarray:
        """A row per trigram number, telling for each text whether it holds the trigram."""
        texts = texts.cast(pa.large_string()).fill_null("")
        ends = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
        held = np.zeros((len(self.numbers) + 1, len(texts)), dtype=bool)
        if len(texts) and ends[-1] > ends[0]:
            data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)
            for at in range(int(ends[0]), int(ends[-1]) - 2, step):
                part = _LOWER[data[at : min(at + step + 2, int(ends[-1]))]].astype(np.uint32)
                number = self.number_of[part[:-2] << 16 | part[1:-1] << 8 | part[2:]]
                places = np.flatnonzero(number)
                text = np.searchsorted(ends, places + at, "right") - 1
                within = places + at + 3 <= ends[text + 1]
                held[number[places[within]], text[within]] = True
        return held

    def candidates(self, rule: Rule, held: np.ndarray) -> np.ndarray:
        """Positions of the texts that ``rule`` can match."""
        found = np.ones(held.shape[1], dtype=bool)
        for sets in self.queries[rule]:
            found &= np.any([np.all(held[[self.numbers[t] for t in s]], axis=0) for s in sets], axis=0)
        return np.flatnonzero(found)


def spans_of(texts: pa.Array, index: TrigramIndex) -> Iterator[tuple[str, list[tuple[int, int, int]]]]:
    """Each text with its spans (start, place of the rule, end) in ascending order."""
    words = texts_of(texts)
    held = index.postings(texts)
    found: list[list[tuple[int, int, int]]] = [[] for _ in words]
    for place, rule in enumerate(index.queries):
        search = re.compile(rule.pattern).finditer
        for k in index.candidates(rule, held).tolist():
            for match in search(words[k]):
                if match.end(rule.group) - match.start(rule.group) >= rule.least:
                    found[k].append((match.start(), place, match.end()))
    for text, spans in zip(words, found):
        yield text, sorted(spans)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per document of ``docs`` (doc_id, text) with the secrets in its whole text.

    ``spans`` joins ``kind:start:end`` in code points, end exclusive, by start
    and then the rules' order.  Base kinds are counted and digested apart.
    Null or empty text has no spans.
    """
    schema = pa.schema([("doc_id", pa.int64()), *((f"n_{rule.kind}", pa.int64()) for rule in BASE), ("base_sha256", pa.string()), ("spans", pa.string())])

    def find(batches):
        index = TrigramIndex(rules)
        base = {place for place, rule in enumerate(rules) if rule in BASE}
        for batch in small_batches(batches):
            counts, digests, joined = [], [], []
            for _, spans in spans_of(batch["text"], index):
                named = [(place, f"{rules[place].kind}:{start}:{end}") for start, place, end in spans]
                kinds = [rules[place].kind for place, _ in named]
                counts.append([kinds.count(rule.kind) for rule in BASE])
                digests.append(sha256(",".join(name for place, name in named if place in base).encode()).hexdigest())
                joined.append(",".join(name for _, name in named))
            per_kind = [pa.array([row[k] for row in counts], pa.int64()) for k in range(len(BASE))]
            yield from record_batches(schema, [batch["doc_id"], *per_kind, pa.array(digests, pa.string()), pa.array(joined, pa.string())])

    returned = "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(find, returned)


def mask_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by its kind in brackets and ``n_chars`` brought up to date.

    Overlapping spans become one mask, named by the first.  Null text stays null.
    """

    def mask(batches):
        index = TrigramIndex(rules)
        for batch in small_batches(batches):
            texts = []
            for text, spans in spans_of(batch["text"], index):
                parts, at = [], 0
                for start, place, end in spans:
                    if start >= at:
                        parts += [text[at:start], f"[{rules[place].kind}]"]
                    at = max(at, end)
                texts.append("".join([*parts, text[at:]]))
            new = pa.array(texts, pa.string(), mask=batch["text"].is_null().to_numpy(zero_copy_only=False))
            changed = {"text": new.cast(batch["text"].type)}
            if "n_chars" in batch.schema.names:
                changed["n_chars"] = pa.compute.utf8_length(new).cast(batch["n_chars"].type)
            yield pa.record_batch([changed.get(name, batch[name]) for name in batch.schema.names], names=batch.schema.names)

    return docs.mapInArrow(mask, docs.schema)


def secrets_in_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The secrets in every whole text of ``documents``."""
    return find_secrets(read_table(spark, sf_dir, "documents"))
