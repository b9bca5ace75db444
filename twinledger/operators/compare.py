"""Per-group totals of two sides and the gaps between them.

``compare_sides`` takes rows that carry a side tag (the detail of a
reconciliation, or whole feeds) and returns, per group, each side's row
count and amount sum and the signed gap left minus right.

It is one aggregation with conditional sums, not two aggregations and a
full outer join: Spark cannot broadcast either side of a full outer join,
so the join would be a second sort-merge shuffle.  Pairing rules are kept
exactly:

* ``null_safe=False`` reproduces a plain-equality full join: a group with
  a null in any key column never pairs, so it yields one row per side.
  The side tag joins the grouping key for exactly those groups.
* ``missing_as_zero=False`` computes the gap while an absent side (or an
  all-null sum) is still null, so the gap is null and later filled with 0;
  ``True`` fills first, so a one-sided group shows its real gap.

A NaN amount is a value like any other: a sum that holds one is NaN, in batch
and streaming totals alike.  Only ``fill_measures``, which finishes the
reconciliation summary, shows NaN as 0 together with null.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class MeasureNames:
    """Output names of the six measures."""

    left_count: str = "in_cnt"
    left_amount: str = "in_mnt"
    right_count: str = "ze_cnt"
    right_amount: str = "ze_mnt"
    gap_count: str = "ecart_cnt"
    gap_amount: str = "ecart_mnt"

    def all(self) -> list[str]:
        return [self.gap_count, self.gap_amount, self.left_count, self.left_amount, self.right_count, self.right_amount]


def any_null(columns: Sequence[str]) -> Column:
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.col(c).isNull()
    return cond


def compare_sides(
    rows: DataFrame,
    keys: Sequence[str],
    side: str,
    amount: str,
    left_tag: str,
    right_tag: str,
    names: MeasureNames = MeasureNames(),
    null_safe: bool = False,
    missing_as_zero: bool = False,
    fill_zero: bool = True,
    zero: Column | None = None,
    copies: str | None = None,
) -> DataFrame:
    """Count and amount of each side per group of ``keys``, with the signed gap.

    ``rows`` holds ``keys``, ``side`` (``left_tag`` or ``right_tag``) and ``amount``.
    With ``copies`` each row stands for that many equal ones.
    Output: ``keys`` followed by the six measures of ``names``.  ``zero`` is
    the literal used for filling amount nulls (defaults to 0 of the amount type).
    """
    keys = list(keys)
    is_left = F.col(side) == F.lit(left_tag)
    is_right = F.col(side) == F.lit(right_tag)
    group_cols = [F.col(k) for k in keys]
    if not null_safe:
        # Groups with a null key never pair across sides: split them by side.
        group_cols.append(F.when(any_null(keys), F.col(side)).alias("_unpaired_side"))
    n = F.col(copies) if copies else F.lit(1).cast("long")
    value = F.col(amount) * n if copies else F.col(amount)
    agg = rows.groupBy(*group_cols).agg(
        F.sum(F.when(is_left, n)).alias("_ln"),
        F.sum(F.when(is_right, n)).alias("_rn"),
        F.sum(F.when(is_left, value)).alias("_ls"),
        F.sum(F.when(is_right, value)).alias("_rs"),
    )
    ln, rn, ls, rs = F.col("_ln"), F.col("_rn"), F.col("_ls"), F.col("_rs")
    amount_type = rows.schema[amount].dataType
    z = zero if zero is not None else F.lit(0).cast(amount_type)
    if missing_as_zero:
        ln, rn = F.coalesce(ln, F.lit(0).cast("long")), F.coalesce(rn, F.lit(0).cast("long"))
        ls, rs = F.coalesce(ls, z), F.coalesce(rs, z)
    out = agg.select(
        *keys,
        (ln - rn).alias(names.gap_count),
        (ls - rs).alias(names.gap_amount),
        ln.alias(names.left_count),
        ls.alias(names.left_amount),
        rn.alias(names.right_count),
        rs.alias(names.right_amount),
    )
    return fill_measures(out, names, z) if fill_zero else out


def fill_measures(df: DataFrame, names: MeasureNames = MeasureNames(), zero: Column | None = None) -> DataFrame:
    """Null (and NaN) measures become 0; key columns, even numeric ones, are left alone."""
    cols = []
    counts = {names.gap_count, names.left_count, names.right_count}
    amounts = {names.gap_amount, names.left_amount, names.right_amount}
    for f in df.schema.fields:
        c = F.col(f.name)
        if f.name in counts:
            cols.append(F.coalesce(c, F.lit(0).cast("long")).alias(f.name))
        elif f.name in amounts:
            z = zero if zero is not None else F.lit(0).cast(f.dataType)
            if f.dataType.typeName() in ("double", "float"):
                cols.append(F.when(c.isNull() | F.isnan(c), z).otherwise(c).alias(f.name))
            else:
                cols.append(F.coalesce(c, z).alias(f.name))
        else:
            cols.append(c)
    return df.select(*cols)


def signed_gap(left: Column, right: Column) -> Column:
    """Left minus right; null when either is null."""
    return left - right


def totals_by_group(rows: DataFrame, keys: Sequence[str], amount: str, count_name: str, amount_name: str) -> DataFrame:
    """Row count and sum of non-null amounts per group (null when all amounts are null)."""
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name), F.sum(amount).alias(amount_name))


def full_outer_join(left: DataFrame, right: DataFrame, keys: Sequence[str], null_safe: bool = False) -> DataFrame:
    """Full outer equi-join with merged key columns.

    With ``null_safe`` a null key pairs with a null key; otherwise it never pairs.
    """
    keys = list(keys)
    if not null_safe:
        return left.join(right, keys, "full")
    l = left.select(*[F.col(k).alias(f"_l_{k}") for k in keys], *[c for c in left.columns if c not in keys])
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = F.col(f"_l_{k}").eqNullSafe(F.col(f"_r_{k}"))
        cond = c if cond is None else cond & c
    j = l.join(r, cond, "full")
    merged = [F.coalesce(F.col(f"_l_{k}"), F.col(f"_r_{k}")).alias(k) for k in keys]
    rest = [c for c in j.columns if not c.startswith("_l_") and not c.startswith("_r_")]
    return j.select(*merged, *rest)


def order_nulls_first(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort ascending on ``keys`` with nulls first (text by code point)."""
    return df.orderBy(*[F.col(k).asc_nulls_first() for k in keys])
