"""Reading the corpus tables and writing intermediate ones."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinledger.sources.workspace import new_run_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of a data folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def written(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Several branches of a plan can then read it without computing it again,
    and a lost executor repeats nothing that came before.
    """
    path = new_run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def small_batches(batches: Iterable[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """``batches`` in slices, so that few texts at a time are held as Python strings.

    Arrow's memory of earlier batches goes back to the system, which the
    worker of a long job would otherwise keep.
    """
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)
        del batch
        pa.default_memory_pool().release_unused()


def record_batches(schema: pa.Schema, columns: Iterable, most_bytes: int = 32 << 20) -> Iterator[pa.RecordBatch]:
    """One set of result columns as record batches of at most about ``most_bytes``."""
    table = pa.table(list(columns), schema=schema)
    rows = max(1, table.num_rows * most_bytes // max(table.nbytes, 1))
    yield from table.combine_chunks().to_batches(max_chunksize=rows)


def texts_of(column: pa.Array) -> list[str]:
    """Python strings of a text column; null becomes empty text."""
    return [text or "" for text in column.to_pylist()]


def joinable(df: DataFrame, most_rows: int = 1_000_000) -> DataFrame:
    """``df`` of narrow rows, marked for a broadcast join if it has at most ``most_rows``; else Spark shuffles it."""
    return F.broadcast(df) if df.limit(most_rows + 1).count() <= most_rows else df


def keep_rows(docs: DataFrame, columns: list[str], chooser: Callable[[], Callable[..., Iterable[bool]]]) -> DataFrame:
    """The rows of ``docs`` that the function made by ``chooser`` accepts, with all their columns.

    ``chooser`` is called once in each task; its function gets the named
    columns of a batch as Arrow arrays and returns a truth value for each row.
    """

    def keep(batches):
        chosen = chooser()
        for batch in small_batches(batches):
            yield batch.filter(pa.array(chosen(*(batch[c] for c in columns)), pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
