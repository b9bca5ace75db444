"""Token-id files: every document's token ids in document order, as Parquet list columns.

A file holds the rows of one range of ``doc_id``.  Token ids are dictionary
encoded (a vocabulary's ids fit one dictionary page, so an id takes two bytes
or less) and the whole-number columns are delta encoded; row groups and pages
are small enough that a reader who wants some documents, or only the metadata,
skips the rest by the page index.
"""

from __future__ import annotations

import os
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from twinledger.llm.subwords import encoder
from twinledger.llm.tables import read_table, record_batches, texts_of
from twinledger.sources.workspace import new_run_dir

FILE_SCHEMA = "part int, doc_id long, part_start long, n_tokens long, ids array<int>"
_ARROW = pa.schema([("part", pa.int32()), ("doc_id", pa.int64()), ("part_start", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.list_(pa.int32()))])

#: Parquet writer settings: version 2 pages delta-encode whole numbers that have no dictionary.
LAYOUT = {
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary": "false",
    "parquet.enable.dictionary#ids.list.element": "true",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "1000",
    "compression": "zstd",
}


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 1) -> None:
    """Encode ``docs`` (doc_id, text) by a tokenizers file and write the ids to ``path`` in ascending doc_id.

    ``end_id`` closes each document.  Null or empty text gives the end id
    alone; null doc_ids come first; repeated doc_ids lie side by side, ordered
    by a hash of their text; an empty table gives no files with rows.
    """

    def encode(batches):
        part, start = TaskContext.get().partitionId(), 0
        encode_text = encoder(tokenizer).encode
        end = np.array([end_id], dtype="<u4").tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                rows = batch.slice(at, 1000)
                ids = [encode_text(text) + end for text in texts_of(rows["text"])]
                ends = np.cumsum([0] + [len(x) // 4 for x in ids])
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), "<i4")))
                columns = [pa.array(np.full(len(ids), part, "i4")), rows["doc_id"], pa.array(start + ends[:-1]), pa.array(np.diff(ends)), lists]
                start += int(ends[-1])
                yield from record_batches(_ARROW, columns)

    ordered = (
        docs.select(F.col("doc_id").cast("long"), "text")
        .withColumn("tie", F.xxhash64("text"))
        .repartitionByRange("doc_id", "tie")
        .sortWithinPartitions("doc_id", "tie")
        .select("doc_id", "text")
    )
    ordered.mapInArrow(encode, FILE_SCHEMA).write.options(**LAYOUT).parquet(path)


def with_starts(rows: DataFrame, files: DataFrame) -> DataFrame:
    """``rows`` of token files with ``start``, the ids of all documents before, in place of ``part`` and ``part_start``.

    A part's first id follows from the totals of the parts before it, which
    are read from the metadata columns of ``files`` alone.
    """
    totals = files.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base"))
    return rows.join(bases, "part").withColumn("start", F.col("base") + F.col("part_start")).drop("part", "part_start", "base")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The rows of token files; only the columns and pages that a query uses are read."""
    return spark.read.schema(FILE_SCHEMA).parquet(path)


def checksums(files: DataFrame) -> DataFrame:
    """Each document's place, length and crc32 of its ids, from token files."""
    kept = ["part", "part_start", "doc_id", "n_tokens"]

    def sums(batches):
        for batch in batches:
            lists = batch["ids"]
            ends = lists.offsets.to_numpy().tolist()
            data = memoryview(np.ascontiguousarray(lists.values.to_numpy(zero_copy_only=False), dtype="<i4")).cast("B")
            found = pa.array([crc32(data[4 * a : 4 * b]) for a, b in zip(ends, ends[1:])], pa.int64())
            yield pa.record_batch([*(batch[c] for c in kept), found], names=[*kept, "ids_crc32"])

    summed = files.select(*kept, "ids").mapInArrow(sums, "part int, part_start long, doc_id long, n_tokens long, ids_crc32 long")
    return with_starts(summed, files).select("doc_id", "start", "n_tokens", "ids_crc32")


def token_file_checksums(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the token files of ``documents`` and return each document's place, length and checksum as read back."""
    path = new_run_dir(spark, "token-files")
    write_token_files(read_table(spark, sf_dir, "documents"), path, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return checksums(read_token_files(spark, path))
