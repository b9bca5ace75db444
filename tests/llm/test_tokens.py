"""Token files, packing and byte-level BPE against the tokenizer libraries run on whole texts."""

from __future__ import annotations

import os
import random
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest
import tiktoken
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.rows import DOCUMENT, ODD_TEXTS, documents
from twinledger.llm import byte_pairs, packing, sentence_pieces, token_files

FOLDER = os.environ["TOKENIZER_DIR"]
PIECES = os.path.join(FOLDER, "piece_bpe_32k.model")


def whole_text_ids(name, text):
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, name))
    tokenizer.encode_special_tokens = True
    return tokenizer.encode(text or "", add_special_tokens=False).ids + [1]


def checksum(ids):
    return crc32(np.array(ids, dtype="<u4").tobytes())


def test_token_files_hold_whole_texts_in_order(spark, scratch_dir):
    docs = documents(spark, ODD_TEXTS).union(documents(spark, ODD_TEXTS[-1:]).selectExpr("null", "text", "lang", "source", "n_chars", "start"))
    path = f"{scratch_dir}/tokens"
    token_files.write_token_files(docs, path, os.path.join(FOLDER, "word_bpe_49k.json"))
    got = token_files.checksums(token_files.read_token_files(spark, path)).orderBy("start").collect()
    want, start = [], 0
    for doc_id, text in [(None, ODD_TEXTS[-1]), *enumerate(ODD_TEXTS)]:
        ids = whole_text_ids("word_bpe_49k.json", text)
        want.append((doc_id, start, len(ids), checksum(ids)))
        start += len(ids)
    assert [tuple(row) for row in got] == want
    plan = token_files.read_token_files(spark, path).select("doc_id", "n_tokens")._jdf.queryExecution().executedPlan().toString()
    assert "ids:array" not in plan


def test_empty_tables(spark, scratch_dir):
    none = spark.createDataFrame([], DOCUMENT)
    token_files.write_token_files(none, f"{scratch_dir}/none", os.path.join(FOLDER, "word_bpe_49k.json"))
    assert token_files.read_token_files(spark, f"{scratch_dir}/none").count() == 0
    assert packing.pack_table(none).count() == 0
    assert byte_pairs.round_trip(none, os.path.join(FOLDER, "byte_bpe_50k.tiktoken")).count() == 0
    assert sentence_pieces.round_trip(none, PIECES).count() == 0


def test_packing_keeps_every_id_once(spark):
    texts = [*ODD_TEXTS, *(" ".join(f"word{i * j}" for j in range(40 * i)) for i in range(40))]
    rows = packing.pack_table(documents(spark, texts)).collect()
    by_doc, by_sequence = {}, {}
    for row in rows:
        by_doc.setdefault(row.doc_id, []).append(row)
        by_sequence.setdefault(row.sequence_id, []).append(row)
    for doc_id, text in enumerate(texts):
        ids, at = whole_text_ids("byte_bpe_50k.json", text), 0
        for row in sorted(by_doc[doc_id], key=lambda row: row.start):
            assert (row.start, row.doc_tokens) == (at, len(ids))
            assert row.ids_crc32 == checksum(ids[at : at + row.length])
            at += row.length
        assert at == len(ids)
    for pieces in by_sequence.values():
        at = 0
        for row in sorted(pieces, key=lambda row: row.offset):
            assert row.offset == at
            at += row.length
        assert at <= 2048
    total = sum(row.length for row in rows)
    assert len(by_sequence) <= total / 2048 * 1.1 + 2


def test_first_fit_takes_the_first_bin_with_room():
    lengths = sorted(random.Random(5).choices(range(1, 50), k=300), reverse=True)
    bins, offsets = packing.first_fit(lengths, 64)
    filled = []
    for length, got, offset in zip(lengths, bins, offsets):
        want = next((b for b, used in enumerate(filled) if used + length <= 64), len(filled))
        filled += [0] * (want == len(filled))
        assert (got, offset) == (want, filled[want])
        filled[want] += length


def test_byte_pairs_equal_the_library_and_decode(spark):
    path = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")
    library = tiktoken.Encoding("made-up", pat_str=byte_pairs.PATTERN, mergeable_ranks=byte_pairs.read_ranks(path), special_tokens={})
    draw = random.Random(7)
    letters = ["a", "b", "the", "tion", "é", "ß", " ", "\n", "  ", "!", "=", "'s", "1", "漢", "🙂", "\x1c", "\x85", "\t", " "]
    texts = [*ODD_TEXTS, *("".join(draw.choices(letters, k=draw.randint(1, 30))) for _ in range(3000))]
    for row in byte_pairs.round_trip(documents(spark, texts), path).collect():
        ids = library.encode_ordinary(texts[row.doc_id] or "")
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == sha256((texts[row.doc_id] or "").encode()).hexdigest()


def test_sentence_pieces_equal_the_library(spark):
    library, draw = SentencePieceProcessor(model_file=PIECES), random.Random(9)
    parts = ["▁", "  ", " ", "\n", "\t", "\x00", "\xa0", "é", "漢", "🙂", "\ufffd", "<s>", "<0x41>", "it's", "(", "12", "tion", "THE", "a", "b"]
    texts = [*ODD_TEXTS, *("".join(draw.choices(parts, k=draw.randint(1, 200))) for _ in range(2000))]
    rows = sentence_pieces.round_trip(documents(spark, texts), PIECES).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = library.encode(texts[row.doc_id] or "")
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == sha256(library.decode(ids).encode()).hexdigest()


def test_piece_encoder_names_a_word_that_the_library_encodes_otherwise():
    pieces = sentence_pieces.PieceEncoder(PIECES)
    pieces.places.clear()  # as if nothing ever merged
    pieces.encode("the other way there")
    with pytest.raises(ValueError, match="differ on"):
        pieces.check()
