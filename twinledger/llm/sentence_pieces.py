"""SentencePiece ids of whole texts for merge-type vocabularies, and the texts they decode to.

An agenda of adjacent symbol pairs, best score first, merges characters to
pieces.  Unless a piece has a space after another character, words are encoded
on their own and their ids are kept in a bounded memo.  The sentencepiece
library encodes the new words of each Arrow batch as well, and any difference
is an error.
"""

from __future__ import annotations

import os
import re
from array import array
from hashlib import sha256
from heapq import heapify, heappop, heappush
from itertools import chain
from operator import add

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinledger.llm.subwords import Memo
from twinledger.llm.tables import read_table, record_batches, texts_of

#: How sentencepiece writes a space.
SPACE = "▁"
#: Spaces belong to what follows them.
WORDS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
#: The place of a pair that makes no piece; agendas of up to ``FEW`` symbols are searched, longer ones are heaps.
NEVER, FEW = float("inf"), 100


class PieceEncoder:
    """Encodes by the merge-type vocabulary with byte fallback in the file ``path``."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.library = library = SentencePieceProcessor(model_file=path)
        pieces = range(library.get_piece_size())
        special = {i for i in pieces if library.is_control(i) or library.is_unknown(i) or library.is_byte(i)}
        if not any(map(library.is_byte, pieces)) or any(map(library.is_unused, pieces)) or library.normalize("a") != f"{SPACE}a":
            raise ValueError(f"{path} has no byte fallback, has unused pieces or puts no space before a text")
        self.ids = {library.id_to_piece(i): i for i in pieces if i not in special}
        self.places = {piece: 1 - library.get_score(i) for piece, i in self.ids.items() if len(piece) > 1}
        self.bytes = [library.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        crossing = any(SPACE in piece.lstrip(SPACE) for piece in self.ids)
        self.words = (lambda text: [text] if text else []) if crossing else WORDS.findall
        self.memo = Memo(self._word, size=400_000)
        self.unchecked: dict[str, bytes] = {}

    def merge(self, word: str) -> list[int]:
        """Ids of ``word``, in which spaces are written as the vocabulary has them."""
        symbols = (self._merge_few if len(word) <= FEW else self._merge_many)(list(word))
        ids: list[int] = []
        for symbol in symbols:
            ids += [self.ids[symbol]] if symbol in self.ids else [self.bytes[byte] for byte in symbol.encode()]
        return ids

    def _merge_few(self, symbols: list[str]) -> list[str]:
        """Merge by an agenda in text order, which is searched for the first of the best pairs."""
        place = self.places.get
        agenda = [place(pair, NEVER) for pair in map(add, symbols, symbols[1:])]
        while agenda and (best := min(agenda)) != NEVER:
            at = agenda.index(best)
            joined = symbols[at] + symbols.pop(at + 1)
            symbols[at] = joined
            del agenda[at]
            if at < len(agenda):
                agenda[at] = place(joined + symbols[at + 1], NEVER)
            if at:
                agenda[at - 1] = place(symbols[at - 1] + joined, NEVER)
        return symbols

    def _merge_many(self, symbols: list[str]) -> list[str]:
        """Merge by an agenda kept as a heap, so that a long run without a cut takes no quadratic time."""
        place, size = self.places.get, len(symbols)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        agenda = [(at, left, pair) for left, pair in enumerate(map(add, symbols, symbols[1:])) if (at := place(pair))]
        heapify(agenda)
        while agenda:
            _, left, joined = heappop(agenda)
            right = after[left]
            if not symbols[left] or right == size or symbols[left] + symbols[right] != joined:
                continue  # one of the two has been merged since
            symbols[left], symbols[right] = joined, ""
            after[left] = following = after[right]
            if following < size:
                before[following] = left
            for first, second in (before[left], left), (left, following):
                if first >= 0 and second < size and (at := place(pair := symbols[first] + symbols[second])):
                    heappush(agenda, (at, first, pair))
        return list(filter(None, symbols))

    def _word(self, word: str) -> tuple[bytes, str]:
        """Ids of a word and their decimal text; ``check`` compares them later."""
        ids = self.merge(word)
        self.unchecked[word] = packed = array("i", ids).tobytes()
        return packed, ",".join(map(str, ids))

    def encode(self, text: str) -> tuple[list[int], str]:
        """Ids of a whole text, and the same as decimals joined by commas."""
        words = map(self.memo.__getitem__, self.words(self.library.normalize(text)))
        ids, decimals = zip(*words) if text else ((), ())
        return array("i", b"".join(ids)).tolist(), ",".join(decimals)

    def check(self) -> None:
        """Compare all words encoded since the last call with the library, which puts a space of its own in front."""
        self.unchecked.pop(SPACE, None)
        expected = self.library.encode([word[1:].replace(SPACE, " ") for word in self.unchecked], num_threads=1)
        if b"".join(self.unchecked.values()) != array("i", chain.from_iterable(expected)).tobytes():
            word = next(word for word, ids in zip(self.unchecked, expected) if self.merge(word) != ids)
            raise ValueError(f"merges and library differ on {word[:80]!r}")
        self.unchecked.clear()


_encoders: dict[str, PieceEncoder] = {}


def piece_encoder(path: str) -> PieceEncoder:
    """The encoder of a vocabulary file, made once per Python worker."""
    if path not in _encoders:
        _encoders[path] = PieceEncoder(path)
    return _encoders[path]


def round_trip(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Encode and decode every text of ``docs`` (doc_id, text) and return digests of both.

    Null or empty text has no tokens; its digests are those of empty text.
    Repeated rows and rows without a doc_id give a row each, as all others do.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("ids_sha256", pa.string()), ("decoded_sha256", pa.string())])

    def code(batches):
        pieces = piece_encoder(vocabulary)
        for batch in batches:
            counts, encoded, decoded = [], [], []
            for text in texts_of(batch["text"]):
                ids, decimals = pieces.encode(text)
                counts.append(len(ids))
                encoded.append(sha256(decimals.encode()).hexdigest())
                decoded.append(sha256(pieces.library.decode(ids).encode()).hexdigest())
            pieces.check()
            yield from record_batches(schema, [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(encoded, pa.string()), pa.array(decoded, pa.string())])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(code, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def piece_coded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts and digests of all ``documents``, encoded by a sentencepiece vocabulary and decoded again."""
    return round_trip(read_table(spark, sf_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
