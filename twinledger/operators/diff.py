"""Differences between two tables of the same shape.

The core operator is ``side_counts``: both tables are tagged, unioned and
grouped once on all compared columns, giving for every distinct row how
many copies each side holds.  Every difference is a filter on that result:

* set difference (``EXCEPT DISTINCT``) on each side: copies on one side, none on the other;
* multiset difference (``EXCEPT ALL``): the surplus copies of the side that has more.

One shuffle serves both directions.  Partial aggregation before the
shuffle collapses repeated rows inside each map task, so a row that recurs
millions of times (a bulk account's identical top-ups) sends at most one
record per map task to its reducer instead of skewing a join.  Grouping
treats null as equal to null and normalises NaN and -0.0, which are the
semantics of ``EXCEPT``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEFT_COPIES = "_left_copies"
RIGHT_COPIES = "_right_copies"

# Surplus copies above this many per row are emitted from several tasks.
COPIES_PER_CHUNK = 100_000


def check_same_shape(left: DataFrame, right: DataFrame, columns: Sequence[str]) -> None:
    """Reject a comparison whose columns differ in type between the two sides."""
    lt = {f.name: f.dataType for f in left.schema.fields}
    rt = {f.name: f.dataType for f in right.schema.fields}
    for c in columns:
        if c not in lt or c not in rt:
            raise ValueError(f"column {c!r} is missing on one side")
        if lt[c] != rt[c]:
            raise TypeError(f"column {c!r} is {lt[c].simpleString()} on the left and {rt[c].simpleString()} on the right")


def side_counts(left: DataFrame, right: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per distinct value of ``columns`` on either side, with the copies each side holds.

    Output: ``columns`` plus ``_left_copies`` and ``_right_copies`` (bigint, 0 when absent).
    """
    columns = list(columns)
    check_same_shape(left, right, columns)
    tagged = left.select(*columns, F.lit(1).alias(LEFT_COPIES), F.lit(0).alias(RIGHT_COPIES)).unionByName(
        right.select(*columns, F.lit(0).alias(LEFT_COPIES), F.lit(1).alias(RIGHT_COPIES))
    )
    return tagged.groupBy(*columns).agg(
        F.sum(LEFT_COPIES).alias(LEFT_COPIES),
        F.sum(RIGHT_COPIES).alias(RIGHT_COPIES),
    )


def one_sided(counts: DataFrame, columns: Sequence[str], tag: str, left_tag: str, right_tag: str) -> DataFrame:
    """Distinct rows present on exactly one side, tagged with the side that has them (set semantics)."""
    l, r = F.col(LEFT_COPIES), F.col(RIGHT_COPIES)
    return counts.where((l == 0) != (r == 0)).select(
        *columns, F.when(l > 0, F.lit(left_tag)).otherwise(F.lit(right_tag)).alias(tag)
    )


def left_only(counts: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct rows of the left side that the right side lacks (``left EXCEPT right``)."""
    return counts.where((F.col(LEFT_COPIES) > 0) & (F.col(RIGHT_COPIES) == 0)).select(*columns)


def right_only(counts: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct rows of the right side that the left side lacks (``right EXCEPT left``)."""
    return counts.where((F.col(RIGHT_COPIES) > 0) & (F.col(LEFT_COPIES) == 0)).select(*columns)


def _repeat(df: DataFrame, count_col: str, chunk: int) -> DataFrame:
    """Each row of ``df`` repeated ``count_col`` times, without that column.

    A row is first split into chunks of at most ``chunk`` copies; the chunks
    are spread over tasks by an exchange on (row, chunk number) and expanded
    there, so one row with a huge count is not written by a single task.
    """
    keep = [c for c in df.columns if c != count_col]
    n = F.col(count_col).cast("long")
    chunked = df.where(n > 0).withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.ceil(n / F.lit(chunk)).cast("long") - 1))
    )
    chunked = chunked.withColumn("_size", F.least(F.lit(chunk).cast("long"), n - F.col("_chunk") * chunk))
    spread = chunked.repartition(*keep, "_chunk")
    return spread.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_size")))).select(*keep)


def surplus_counts(counts: DataFrame, columns: Sequence[str], tag: str, left_tag: str, right_tag: str, n: str) -> DataFrame:
    """Rows of which one side holds more copies, tagged with that side; ``n`` says how many more."""
    diff = F.col(LEFT_COPIES) - F.col(RIGHT_COPIES)
    side = F.when(diff > 0, F.lit(left_tag)).otherwise(F.lit(right_tag))
    return counts.where(diff != 0).select(*columns, side.alias(tag), F.abs(diff).alias(n))


def surplus_copies(
    counts: DataFrame, columns: Sequence[str], tag: str, left_tag: str, right_tag: str, chunk: int = COPIES_PER_CHUNK
) -> DataFrame:
    """Multiset difference both ways: a row with ``a`` left and ``b`` right copies appears
    ``a - b`` times tagged left or ``b - a`` times tagged right (``EXCEPT ALL``)."""
    base = surplus_counts(counts, columns, tag, left_tag, right_tag, "_n")
    keep = [*columns, tag]
    # Rows with few surplus copies expand in place; rows with many are spread first.
    small = base.where(F.col("_n") <= chunk).withColumn(
        "_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_n")))
    ).select(*keep)
    large = _repeat(base.where(F.col("_n") > chunk), "_n", chunk)
    return small.unionByName(large)


def tag_rows(df: DataFrame, tag: str, value: str, position: int | None = None) -> DataFrame:
    """Add the constant column ``tag`` = ``value``, at ``position`` among the columns if given."""
    cols = list(df.columns)
    lit = F.lit(value).alias(tag)
    if position is None:
        return df.select(*cols, lit)
    return df.select(*cols[:position], lit, *cols[position:])


def union_all(left: DataFrame, right: DataFrame) -> DataFrame:
    """Rows of both tables, matched by column name, duplicates kept."""
    return left.unionByName(right)
