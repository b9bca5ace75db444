"""Byte-level BPE from merge ranks alone: exact encoding in linear time, and decoding.

A sequence of tokens is the one that the merges produce exactly when every two
neighbours in it are.  So the encoder takes the longest token at each place,
found in an Aho-Corasick trie over the bytes (as Latin-1 characters), keeps it
if it agrees with its left neighbour, and otherwise tries shorter ones or steps
back.
"""

from __future__ import annotations

import base64
import os
from functools import cache, lru_cache
from hashlib import sha256
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinledger.llm.subwords import Memo, units
from twinledger.llm.tables import read_table, record_batches, texts_of

#: The split pattern of the public byte-level rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a ``.tiktoken`` file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class BytePairs:
    """Encoder and decoder for one table of merge ranks."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        import ahocorasick
        import regex

        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.decimals = {rank: str(rank) for rank in ranks.values()}
        self.split = regex.compile(pattern).findall
        self.places = ahocorasick.Automaton()
        for token in ranks:
            self.places.add_word(token.decode("latin-1"), token)
        self.reach = max(map(len, ranks))
        self.shorter = cache(self._shorter)
        self.agree = lru_cache(1 << 18)(self._agree)
        self.memo = Memo(self._unit, size=400_000)

    def _longest(self, piece: bytes, letters: str, at: int) -> bytes:
        """The longest token at a place; the trie says how far any token can reach from there."""
        end = at + self.places.longest_prefix(letters[at : at + self.reach])
        while piece[at:end] not in self.ranks:
            end -= 1
        return piece[at:end]

    def _shorter(self, token: bytes) -> bytes | None:
        """The longest token that begins ``token`` and is shorter."""
        return next((token[:n] for n in range(len(token) - 1, 0, -1) if token[:n] in self.ranks), None)

    def _agree(self, left: bytes, right: bytes) -> bool:
        """Whether merging ``left + right`` from single bytes ends in just these two tokens."""
        rank, never = self.ranks.get, len(self.ranks)
        parts = [bytes([byte]) for byte in left + right]
        ranks = [rank(a + b, never) for a, b in pairwise(parts)]
        while ranks and (best := min(ranks)) < never:
            at = ranks.index(best)
            parts[at] = joined = parts[at] + parts.pop(at + 1)
            del ranks[at]
            if at < len(ranks):
                ranks[at] = rank(joined + parts[at + 1], never)
            if at:
                ranks[at - 1] = rank(parts[at - 1] + joined, never)
        return parts == [left, right]

    def encode_piece(self, piece: bytes) -> list[int]:
        """Ids of one match of the split pattern."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        letters = piece.decode("latin-1")
        dead = bytearray(len(piece) + 1)  # places from which the rest can't be encoded
        found: list[bytes] = []
        at, token = 0, self._longest(piece, letters, 0)
        while at < len(piece):
            while token and (dead[at + len(token)] or found and not self.agree(found[-1], token)):
                token = self.shorter(token)
            if token:
                found.append(token)
                at += len(token)
                token = self._longest(piece, letters, at) if at < len(piece) else None
            else:
                dead[at] = 1
                token = found.pop()
                at -= len(token)
        return [self.ranks[token] for token in found]

    def _unit(self, unit: str) -> tuple[int, ...]:
        return tuple(id for piece in self.split(unit) for id in self.encode_piece(piece.encode()))

    def encode(self, text: str) -> list[int]:
        """Ids of a text, each match of the split pattern on its own."""
        return [id for unit in map(self.memo.__getitem__, units(text)) for id in unit]

    def decode(self, ids: list[int]) -> bytes:
        """The bytes that ``ids`` stand for."""
        return b"".join(map(self.tokens.__getitem__, ids))


_coders: dict[str, BytePairs] = {}


def coder(path: str) -> BytePairs:
    """The coder of a rank file, made once per Python worker."""
    if path not in _coders:
        _coders[path] = BytePairs(read_ranks(path))
    return _coders[path]


def round_trip(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Encode and decode every text of ``docs`` (doc_id, text) and return digests of both.

    Null or empty text has no tokens; its digests are those of empty text.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("ids_sha256", pa.string()), ("decoded_sha256", pa.string())])

    def code(batches):
        pairs = coder(ranks_path)
        for batch in batches:
            rows = []
            for text in texts_of(batch["text"]):
                ids = pairs.encode(text)
                written = " ".join(map(pairs.decimals.__getitem__, ids))
                rows.append((len(ids), sha256(written.encode()).hexdigest(), sha256(pairs.decode(ids)).hexdigest()))
            counts, encoded, decoded = zip(*rows) if rows else ([], [], [])
            yield from record_batches(schema, [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(encoded, pa.string()), pa.array(decoded, pa.string())])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(code, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def coded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts and digests of all ``documents``, encoded by byte-level ranks and decoded again."""
    return round_trip(read_table(spark, sf_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
