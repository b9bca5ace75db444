"""Token ids of whole texts by a public tokenizer file, encoding each distinct unit of text once.

Text is cut only where no token can cross: before the last white-space
character of a run, when that is a blank or a line feed and a character
follows.  The units repeat a lot, so their ids are kept in a bounded memo and
the tokenizer sees only new units.
"""

from __future__ import annotations

import gc
import os
import re
from collections.abc import Callable
from struct import pack



#: White space as the tokenizers' own split patterns see it (Unicode property White_Space).
SPACE = "\t-\r \x85\xa0  -     　"
_UNIT = re.compile(rf"[ \n]?[^{SPACE}]+|[{SPACE}]+?(?=[ \n][^{SPACE}])|[{SPACE}]+[^{SPACE}]*")


def units(text: str) -> list[str]:
    """``text`` cut into units that can be tokenized on their own; joined, they are the text again."""
    return _UNIT.findall(text)


class Memo(dict):
    """Remembers a value per unit for two generations of at most ``size`` units each.

    A unit that is used again moves to the current generation, so frequent
    units stay and rare ones go.  Units over ``longest`` characters are not kept.
    """

    def __init__(self, make: Callable, size: int = 250_000, longest: int = 40):
        super().__init__()
        self.make, self.size, self.longest, self.before = make, size, longest, {}

    def __missing__(self, unit):
        value = self.before.get(unit)
        if value is None:
            value = self.make(unit)
            if len(unit) > self.longest:
                return value
        if len(self) >= self.size:
            self.before = dict(self)
            self.clear()
        self[unit] = value
        return value


def byte_letters() -> dict[int, str]:
    """The character that byte-level vocabularies write for each byte: itself if it prints, else one from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [byte for byte in range(256) if byte not in set(shown)]
    return {byte: chr(byte) for byte in shown} | {byte: chr(256 + k) for k, byte in enumerate(hidden)}


#: Latin letters with closing marks, which every split pattern takes apart the same way.
_PLAIN = re.compile(r"([ \n]?)([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@[-`{-~]*)")


class Encoder:
    """Encodes texts to little-endian unsigned 32-bit token ids, without special tokens.

    Plain words go straight to the tokenizer's model; all other units take
    the tokenizer's full way through normaliser and split pattern.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        self.letters = byte_letters()
        self.keeps_space = self.tokenizer.normalizer is None  # else it lower-cases and drops white space
        self.memo = Memo(self._encode)

    def _encode(self, unit: str) -> bytes:
        plain = _PLAIN.fullmatch(unit)
        if not plain:
            ids = self.tokenizer.encode(unit, add_special_tokens=False).ids
        else:
            space, word, marks = plain.groups()
            if not self.keeps_space:
                parts = word.lower(), marks
            elif space == " ":
                parts = space + word, marks
            else:
                parts = space, word, marks
            ids = [token.id for part in parts if part for token in self.model.tokenize(self._written(part))]
        return pack(f"<{len(ids)}I", *ids)

    def _written(self, part: str) -> str:
        if part.isascii():
            return part.replace(" ", self.letters[32]).replace("\n", self.letters[10])
        return part.encode().decode("latin-1").translate(self.letters)

    def encode(self, text: str) -> bytes:
        """Ids of ``text``, as the tokenizer gives them for the whole text."""
        cut = units(text) if self.keeps_space else text.replace("\n", " ").split(" ")
        return b"".join(map(self.memo.__getitem__, cut))


_encoders: dict[str, Encoder] = {}


def encoder(path: str) -> Encoder:
    """The encoder of a tokenizer file, made once per Python worker."""
    if path not in _encoders:
        _encoders[path] = Encoder(path)
    return _encoders[path]


def forget_encoders() -> None:
    """Free the encoders of this Python worker, for tasks that follow an encoding and need the memory themselves."""
    if _encoders:
        _encoders.clear()
        gc.collect()  # an encoder and its memo refer to each other
