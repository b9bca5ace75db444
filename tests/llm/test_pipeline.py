"""The corpus pipeline from raw documents to packed sequences, over made-up tables."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.rows import documents


def test_odd_rows_pass_all_stages(spark, scratch_dir):
    draw = random.Random(4)
    texts = [" ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(60)) for _ in range(20)]
    docs = documents(spark, [*texts, texts[0], texts[0] + " more", None, ""])
    docs = docs.withColumn("digest", F.lit(1)).withColumn("no_id", F.lit(None).cast("string"))
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    labels = spark.createDataFrame([(k, 0, 1) for k in range(20)] + [(None, None, None)], "doc_id long, toxic int, quality int")
    labels.write.parquet(f"{scratch_dir}/labels.parquet")
    pieces = corpus_pipeline.run(spark, scratch_dir).collect()
    kept = {row.doc_id for row in pieces}
    assert set(range(1, 20)) <= kept and len(kept & {0, 20, 21}) == 1
    ends = {}
    for row in sorted(pieces, key=lambda row: (row.sequence_id, row.offset)):
        assert row.offset == ends.get(row.sequence_id, 0)
        ends[row.sequence_id] = row.offset + row.length
    assert max(ends.values()) <= 2048


def test_empty_table_passes_all_stages(spark, scratch_dir):
    documents(spark, ["text"]).limit(0).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int, quality int").write.parquet(f"{scratch_dir}/labels.parquet")
    assert corpus_pipeline.run(spark, scratch_dir).count() == 0
