"""Table sinks and report export.

Published tables are external Parquet tables: a catalog name bound to a
location.  Partitioned tables are written after a ``rebalance`` on their
partition columns, so each partition gets few files while adaptive
execution still splits an oversized partition across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from twinledger.sources.workspace import unique_table_name

OVERWRITE_MODE_CONF = "spark.sql.sources.partitionOverwriteMode"


def _quote(name: str) -> str:
    return ".".join(f"`{p}`" for p in name.split("."))


def _sql_text(value: str) -> str:
    """Text escaped for a single-quoted Spark SQL literal."""
    return value.replace("\\", "\\\\").replace("'", "\\'")


def write_partitioned_table(df: DataFrame, table: str, location: str, partition_by: Sequence[str]) -> None:
    """Replace the whole content of an external table partitioned by ``partition_by``.

    The overwrite is static whatever the session's mode, so partitions of an
    earlier run that the new result lacks are gone.  The mode is set for the
    write only, not stored with the table, so later partition upserts on the
    same table can still replace single partitions.
    """
    with _overwrite_mode(df.sparkSession, "static"):
        (
            df.hint("rebalance", *partition_by)
            .write.mode("overwrite")
            .partitionBy(*partition_by)
            .option("path", location)
            .format("parquet")
            .saveAsTable(table)
        )


def write_table(df: DataFrame, table: str, location: str) -> None:
    """Replace the whole content of an unpartitioned external table."""
    df.write.mode("overwrite").option("path", location).format("parquet").saveAsTable(table)


def table_exists(spark: SparkSession, table: str) -> bool:
    return spark.catalog.tableExists(table)


def create_partitioned_table(
    spark: SparkSession, table: str, location: str, schema: T.StructType, partition_by: Sequence[str]
) -> None:
    """Create an empty external partitioned table if it does not exist yet."""
    if table_exists(spark, table):
        return
    empty = spark.createDataFrame([], schema)
    write_partitioned_table(empty, table, location, partition_by)


@contextmanager
def _overwrite_mode(spark: SparkSession, mode: str):
    """Run inserts with the session's partition overwrite mode set to ``mode``, then restore it."""
    previous = spark.conf.get(OVERWRITE_MODE_CONF, "static")
    spark.conf.set(OVERWRITE_MODE_CONF, mode)
    try:
        yield
    finally:
        spark.conf.set(OVERWRITE_MODE_CONF, previous)


def replace_partitions(
    spark: SparkSession, df: DataFrame, table: str, static: dict[str, str], dynamic: Sequence[str]
) -> None:
    """Replace every partition of ``table`` matching the ``static`` values with the rows of ``df``.

    All matching partitions are cleared first, so a partition for which
    ``df`` has no row ends empty; other partitions are untouched.  ``df``
    holds the table's data columns followed by the ``dynamic`` partition
    columns; a ``static`` value is text or null, as empty text is stored as null.
    """
    view = unique_table_name("_rows")
    df.hint("rebalance", *dynamic).createOrReplaceTempView(view) if dynamic else df.createOrReplaceTempView(view)
    spec = ", ".join([f"`{k}` = '{_sql_text(v)}'" if v else f"`{k}` = null" for k, v in static.items()] + [f"`{c}`" for c in dynamic])
    cols = ", ".join(f"`{c}`" for c in df.columns)
    try:
        with _overwrite_mode(spark, "static"):
            spark.sql(f"INSERT OVERWRITE TABLE {_quote(table)} PARTITION ({spec}) SELECT {cols} FROM `{view}`")
    finally:
        spark.catalog.dropTempView(view)


def overwrite_present_partitions(spark: SparkSession, df: DataFrame, table: str, partition_by: Sequence[str]) -> None:
    """Replace the partitions of ``table`` that ``df`` has rows for; leave every other partition.

    ``df`` holds the table's columns in table order (partition columns last).
    """
    with _overwrite_mode(spark, "dynamic"):
        df.hint("rebalance", *partition_by).write.insertInto(table, overwrite=True)


# Text is written as is: no trimming, nulls as empty fields and empty text as "".
REPORT_OPTIONS = {"header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
# On reading, an unquoted empty field stands for null; this marker never occurs in text.
_NULL_MARK = "\u0000"


def export_report(df: DataFrame, location: str, order: Sequence[str], fmt: str = "csv") -> None:
    """Write a report with one header row as a single file sorted on ``order`` (nulls first), replacing ``location``.

    The report is one file for its reader, so one task sorts and writes it;
    callers pass results whose size is bounded by the calendar and the number
    of categories, not by data volume.
    """
    rows = df.repartition(1).sortWithinPartitions(*[F.col(c).asc_nulls_first() for c in order])
    rows.write.mode("overwrite").options(**REPORT_OPTIONS).format(fmt).save(location)


def read_report(spark: SparkSession, location: str, schema: T.StructType, fmt: str = "csv") -> DataFrame:
    """Read a report written by ``export_report`` back under its schema, in file order.

    Null and empty text come back as they were written.
    """
    reader = spark.read.schema(schema).options(**REPORT_OPTIONS, multiLine=True)
    if fmt == "csv":
        reader = reader.option("nullValue", _NULL_MARK)
    return reader.format(fmt).load(location)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds at least one readable file (a file listing; no job runs)."""
    try:
        return len(spark.read.format("binaryFile").load(path).inputFiles()) > 0
    except AnalysisException:
        return False
