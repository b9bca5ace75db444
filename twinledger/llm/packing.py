"""Packing token sequences: documents cut into pieces, pieces put into sequences of one length.

Pieces are dealt at random into groups, and each group is packed on its own by
first-fit decreasing: longest piece first, each into the first sequence with
room.  A tournament tree over the sequences' free room finds that sequence in
a few steps.
"""

from __future__ import annotations

import os
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinledger.llm.subwords import encoder
from twinledger.llm.tables import read_table, small_batches, texts_of

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
PACKED = f"{PIECES}, sequence_id long, offset long"


def first_fit(lengths: list[int], room: int) -> tuple[list[int], list[int]]:
    """Bin and offset of each length (each at most ``room``), given longest first, by first fit.

    ``free`` is a tournament tree: leaf ``size + b`` holds the free room of bin
    b and every inner node the larger of its two children.
    """
    size = 1 << max(len(lengths) - 1, 0).bit_length()
    free = [room] * (2 * size)
    bins, offsets = [], []
    for length in lengths:
        node = 1
        while node < size:
            node *= 2
            if free[node] < length:
                node += 1
        bins.append(node - size)
        offsets.append(room - free[node])
        free[node] -= length
        while node > 1:
            node //= 2
            larger = max(free[2 * node], free[2 * node + 1])
            if free[node] == larger:
                break
            free[node] = larger
    return bins, offsets


def cut_into_pieces(docs: DataFrame, tokenizer: str, room: int = 2048, end_id: int = 1) -> DataFrame:
    """Token pieces of at most ``room`` ids of every document (doc_id, text), closed by ``end_id``.

    Null or empty text gives one piece with the end id alone.
    """

    def cut(batches):
        encode_text = encoder(tokenizer).encode
        end = np.array([end_id], dtype="<u4").tobytes()
        for batch in small_batches(batches):
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), texts_of(batch["text"])):
                ids = encode_text(text) + end
                total = len(ids) // 4
                for start in range(0, total, room):
                    piece = ids[4 * start : 4 * (start + room)]
                    rows.append((doc_id, start, len(piece) // 4, crc32(piece), total))
            columns = list(zip(*rows)) or [[]] * 5
            yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], names=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


def pack(pieces: DataFrame, room: int = 2048, group: int = 1 << 15) -> DataFrame:
    """Give every piece a sequence and an offset in it; no sequence holds more than ``room`` ids.

    ``pieces`` has the columns of ``cut_into_pieces``.  They are dealt evenly
    over the tasks whatever their keys, and each task packs ``group`` pieces
    at a time, in an order drawn by hash.
    """
    key = F.xxhash64("doc_id", "start", "ids_crc32")

    def fit(batches):
        sequence = TaskContext.get().partitionId() << 40
        waiting, held = [], 0

        def packed():
            nonlocal sequence
            table = pa.Table.from_batches(waiting)
            table = table.take(np.argsort(-table["length"].to_numpy(), kind="stable"))
            bins, offsets = first_fit(table["length"].to_pylist(), room)
            table = table.append_column("sequence_id", pa.array(np.array(bins, dtype="i8") + sequence))
            table = table.append_column("offset", pa.array(offsets, pa.int64()))
            sequence += max(bins) + 1
            return table.to_batches()

        for batch in batches:
            while batch.num_rows:
                part = batch.slice(0, group - held)
                batch = batch.slice(part.num_rows)
                waiting.append(part)
                held += part.num_rows
                if held == group:
                    yield from packed()
                    waiting, held = [], 0
        if held:
            yield from packed()

    dealt = pieces.select("*", key.alias("draw")).hint("rebalance")
    return dealt.sortWithinPartitions("draw", "doc_id", "start").drop("draw").mapInArrow(fit, PACKED)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All ``documents`` packed into sequences of 2048 tokens: one row per piece."""
    return pack_table(read_table(spark, sf_dir, "documents"))


def pack_table(docs: DataFrame) -> DataFrame:
    """``docs`` cut by the byte-level tokenizer of the folder TOKENIZER_DIR and packed."""
    return pack(cut_into_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))
