"""Streaming sources and the exactly-once batch writer shared by the streaming jobs.

Feeds are read with the file source under their declared schemas; every
new file that lands under a feed's location is picked up once.  Results
leave a micro-batch through ``foreachBatch`` into a folder named after the
batch id, overwritten if the batch is replayed after a failure, so each
batch is written exactly once however often it runs.  Progress lives in
the query's checkpoint folder, from which a stopped query resumes.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from twinledger.sources import feeds
from twinledger.sources.schemas import IN_FEED_SCHEMA, ZEBRA_FEED_SCHEMA

BATCH_COLUMN = "batch_id"


def stream_location(path: str) -> str:
    """A file-source location for ``path``: a glob naming exactly it, so a single file works too."""
    parent, name = posixpath.split(path.rstrip("/"))
    return f"{parent}/{{{name}}}"


def folder_value(column: str) -> Column:
    """The value that a ``column=value`` folder on a row's file path gives, as text; null if there is none.

    Folder names escape special characters, and the path escapes them again.
    """
    in_path = F.regexp_extract("_metadata.file_path", f"/{column}=([^/]*)/", 1)
    value = in_path
    for _ in range(2):
        value = F.url_decode(F.replace(value, F.lit("+"), F.lit("%2B")))
    return F.when(~in_path.isin("", "__HIVE_DEFAULT_PARTITION__"), value)


def read_stream(
    spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None,
    folder_columns: Sequence[str] = ("year", "month", "day"),
) -> DataFrame:
    """A stream of the Parquet files under ``path``, under a declared schema.

    Files in sub-folders count too, for instance one sub-folder per delivered
    load.  ``folder_columns`` (text) are taken from ``column=value`` folders
    where a file lies in such, else from the file.
    """
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows = reader.parquet(stream_location(path))
    laid_out = {c: F.when(F.col("_metadata.file_path").contains(f"/{c}="), folder_value(c)).otherwise(F.col(c)) for c in folder_columns}
    return rows.select(*[laid_out[c].alias(c) if c in laid_out else F.col(c) for c in schema.fieldNames()])


def in_stream(spark: SparkSession, in_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return read_stream(spark, in_path, IN_FEED_SCHEMA, max_files_per_trigger)


def zebra_stream(spark: SparkSession, zebra_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return read_stream(spark, zebra_path, ZEBRA_FEED_SCHEMA, max_files_per_trigger)


def table_paths(data_dir: str) -> tuple[str, str]:
    """Locations of the two feeds in a data folder."""
    return feeds.table_path(data_dir, feeds.IN_TABLE), feeds.table_path(data_dir, feeds.ZEBRA_TABLE)


def batch_writer(folder: str, transform: Callable[[DataFrame, int], DataFrame] | None = None):
    """A ``foreachBatch`` function writing each micro-batch to ``folder/batch_id=<id>``.

    A replayed batch overwrites its own folder, so the folder holds every
    batch exactly once.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch, batch_id) if transform else batch
        out.write.mode("overwrite").parquet(f"{folder}/{BATCH_COLUMN}={batch_id}")

    return write


def run_until_drained(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to process everything present, then surface any failure."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err
