"""Scans of the feeds and the rule table.

A data folder holds one Parquet dataset per table, named
``<folder>/<table>.parquet`` (a file or a directory of files).  Every scan
imposes the declared schema, so Catalyst prunes columns and pushes filters
into the Parquet reader.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from twinledger.functions.text import stored_month_key
from twinledger.sources.schemas import IN_FEED_SCHEMA, TOPUP_TYPES_SCHEMA, ZEBRA_FEED_SCHEMA

IN_TABLE = "in_topups"
ZEBRA_TABLE = "zebra_topups"
TYPES_TABLE = "topup_types"


def table_path(data_dir: str, table: str) -> str:
    """Location of ``table`` in a data folder."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def check_stored_types(spark: SparkSession, paths: Sequence[str], schema: T.StructType) -> None:
    """Raise TypeError if a file under ``paths`` stores a column in another type than ``schema`` declares.

    Spark itself widens narrower numbers without a word, so a feed delivered
    in a wrong type would pass.  Only file footers are read, by Spark tasks.
    """
    declared = {f.name: f.dataType for f in schema}
    try:
        stored = spark.read.options(mergeSchema=True, recursiveFileLookup=True).parquet(*paths).schema
    except AnalysisException as e:
        if e.getCondition() == "UNABLE_TO_INFER_SCHEMA":  # no files yet
            return
        raise
    for f in stored:
        want = declared.get(f.name, f.dataType)
        times = isinstance(f.dataType, T.TimestampNTZType) and isinstance(want, T.TimestampType)
        if f.dataType != want and not times and not isinstance(f.dataType, T.NullType):
            raise TypeError(f"column {f.name!r} is stored as {f.dataType.simpleString()}, declared as {want.simpleString()}")


def read_with_schema(spark: SparkSession, path: str | Sequence[str], schema: T.StructType) -> DataFrame:
    """Read Parquet under a declared schema: absent columns read as null, other types fail."""
    paths = [path] if isinstance(path, str) else list(path)
    return spark.read.schema(schema).parquet(*paths)


def read_feed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a feed under its declared schema; columns stored in any other type fail, narrower ones too."""
    check_stored_types(spark, [path], schema)
    return read_with_schema(spark, path, schema)


def read_in_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The IN feed of a data folder, 19 declared columns."""
    return read_feed(spark, table_path(data_dir, IN_TABLE), IN_FEED_SCHEMA)


def read_zebra_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ZEBRA feed of a data folder, 12 declared columns."""
    return read_feed(spark, table_path(data_dir, ZEBRA_TABLE), ZEBRA_FEED_SCHEMA)


def read_topup_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rule table of top-up types."""
    return read_with_schema(spark, table_path(data_dir, TYPES_TABLE), TOPUP_TYPES_SCHEMA)


def read_partitioned(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """Read a ``year=/month=/day=`` folder tree under a declared schema.

    Partition columns declared as strings arrive as text exactly as the folder
    names spell them; an empty or null value reads back as null.
    """
    return spark.read.schema(schema).option("basePath", root).parquet(root)


def month_folders(spark: SparkSession, path: str, month: str) -> list[str] | None:
    """The ``year=/month=`` folders under ``path`` that store the month ``yyyyMM``; None if the feed isn't laid out in such.

    Spark lists the files; none is opened.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    part = lambda group: F.regexp_extract("path", r"^(.*/year=([^/]*)/month=([^/]*))/", group)
    folders = files.select(part(1).alias("folder"), part(2).alias("year"), part(3).alias("month")).distinct()
    folders = folders.withColumn("wanted", F.coalesce(stored_month_key("year", "month") == month, F.lit(False)))
    if not folders.where("folder != ''").limit(1).count():
        return None
    return [row.folder for row in folders.where("wanted").collect()]  # a month has one folder, or one for each spelling


def read_stored_month(spark: SparkSession, path: str, schema: T.StructType, month: str) -> DataFrame:
    """The rows of a feed stored in the month ``yyyyMM``.

    Of a feed laid out in folders only that month's files are opened, also to
    check their types; of any other the filter reaches the scan.
    """
    folders = month_folders(spark, path, month)
    if folders is None:
        return read_feed(spark, path, schema).where(stored_month_key("year", "month") == month)
    if not folders:
        return spark.createDataFrame([], schema)
    check_stored_types(spark, folders, schema)
    return spark.read.schema(schema).option("basePath", path).parquet(*folders)


def validate_run_date(run_date: str | None) -> str:
    """A run date must be text starting with ``yyyyMM`` (month 01-12); returns that ``yyyyMM``."""
    if not isinstance(run_date, str) or len(run_date) < 6 or not run_date[:6].isascii() or not run_date[:6].isdigit():
        raise ValueError(f"run_date must start with yyyyMM, got {run_date!r}")
    if not 1 <= int(run_date[4:6]) <= 12:
        raise ValueError(f"run_date has no valid month: {run_date!r}")
    return run_date[:6]
