"""Looser matching on top of the exact reconciliation.

All of these start from rows the exact match left over, so their inputs
are the (small) discrepancies, not the feeds.  Joins are equi-joins on the
subscriber, type and plan plus a bucket of the loosened field:

* a one-day tolerance becomes an equi-join on a candidate date (the other
  side's date shifted by -1, 0, +1);
* an amount tolerance of 1.0 becomes an equi-join on a unit-wide amount
  bucket (and its neighbours) with the exact distance as a residual test.

So no join compares every pair of rows that merely share a subscriber.
One-to-one pairing (multi-pass matching) works on copy counts per distinct
value, never on individual copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from twinledger.functions import rules as R
from twinledger.functions.text import clean_text, digits_only_number, folded, strict_date, strip_leading_prefix
from twinledger.operators.diff import LEFT_COPIES, RIGHT_COPIES
from twinledger.plans import batch
from twinledger.plans import topup as tp
from twinledger.sources.workspace import shared_dir, stage

PAIR_KEYS = ["numero", "type_recharge", "formule"]
AMOUNT_TOLERANCE = 1.0
# Country code put in front of a subscriber number given without it, and the local number length.
COUNTRY_CODE = "221"
LOCAL_NUMBER_LENGTH = 10


def _keys_present(cols: list[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def _bucket(amount: Column, width: float = AMOUNT_TOLERANCE) -> Column:
    """Lower bound of the ``width``-wide bucket holding ``amount`` (double arithmetic, no overflow)."""
    return amount - F.pmod(amount, F.lit(width))


# -- tolerance ----------------------------------------------------------------------------------


def clear_with_tolerance(detail: DataFrame, days: int = 1, tolerance: float = AMOUNT_TOLERANCE) -> DataFrame:
    """Detail rows with no counterpart on the other side within ``days`` days and ``tolerance`` amount.

    A counterpart has equal non-null subscriber, type and plan, a valid
    date at most ``days`` apart and an amount at most ``tolerance`` away.
    No pairing: one counterpart may clear several rows.  Rows with a null
    in any compared field are always kept.
    """
    d = detail.withColumn("_date", strict_date("day"))
    probe = d.withColumn("_bucket", _bucket(F.col("montant"), tolerance))
    usable = _keys_present([*PAIR_KEYS, "_date", "montant"])
    other = (
        d.where(usable)
        .select(*PAIR_KEYS, F.col(tp.SOURCE).alias("_o_side"), F.col("_date").alias("_o_date"), F.col("montant").alias("_o_amount"))
        .distinct()
    )
    shifts = F.array(*[F.lit(s) for s in range(-days, days + 1)])
    near = F.array(*[F.lit(float(s) * tolerance) for s in (-1, 0, 1)])
    expanded = (
        other.withColumn("_shift", F.explode(shifts))
        .withColumn("_near", F.explode(near))
        .select(
            *[F.col(k).alias(f"_o_{k}") for k in PAIR_KEYS],
            "_o_side",
            "_o_amount",
            F.date_add(F.col("_o_date"), F.col("_shift")).alias("_o_match_date"),
            (_bucket(F.col("_o_amount"), tolerance) + F.col("_near")).alias("_o_bucket"),
        )
    )
    cond = (
        (probe["numero"] == expanded["_o_numero"])
        & (probe["type_recharge"] == expanded["_o_type_recharge"])
        & (probe["formule"] == expanded["_o_formule"])
        & (probe["_date"] == expanded["_o_match_date"])
        & (probe["_bucket"] == expanded["_o_bucket"])
        & (probe[tp.SOURCE] != expanded["_o_side"])
        & (F.abs(probe["montant"] - expanded["_o_amount"]) <= tolerance)
    )
    kept = probe.join(expanded, cond, "left_anti")
    return kept.select(*tp.DETAIL_COLUMNS)


def reconcile_with_tolerance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detail rows without a counterpart even when the day may differ by one and the amount by 1.0.

    The detail is probed and joined against itself, so it is staged once.
    """
    return clear_with_tolerance(stage(spark, batch.reconcile_detail(spark, data_dir)))


# -- near-miss pairs ----------------------------------------------------------------------------


def near_miss(detail: DataFrame) -> DataFrame:
    """Pairs of an IN-only and a ZEBRA-only row that are probably the same top-up.

    Kind ``amount``: same subscriber, type, plan and day, both amounts
    present and different.  Kind ``day``: same subscriber, type, plan and
    amount, valid days exactly one day apart.  Every such pair is listed.
    """
    d = detail.where(_keys_present(PAIR_KEYS)).withColumn("_date", strict_date("day"))
    i = d.where(F.col(tp.SOURCE) == tp.IN_SIDE).select(
        *PAIR_KEYS, F.col("day").alias("in_day"), F.col("_date").alias("_i_date"), F.col("montant").alias("in_montant")
    )
    z = d.where(F.col(tp.SOURCE) == tp.ZEBRA_SIDE).select(
        *[F.col(k).alias(f"_z_{k}") for k in PAIR_KEYS],
        F.col("day").alias("ze_day"),
        F.col("_date").alias("_z_date"),
        F.col("montant").alias("ze_montant"),
    )
    same = [i[k] == z[f"_z_{k}"] for k in PAIR_KEYS]
    by_amount = i.where(F.col("in_day").isNotNull() & F.col("in_montant").isNotNull()).join(
        z.where(F.col("ze_montant").isNotNull()),
        [*same, i["in_day"] == z["ze_day"]],
        "inner",
    ).where(F.col("in_montant") != F.col("ze_montant"))
    amount_pairs = by_amount.select(
        *PAIR_KEYS,
        F.lit("amount").alias("kind"),
        "in_day",
        "ze_day",
        "in_montant",
        "ze_montant",
        F.lit(0).alias("day_gap"),
        (F.col("in_montant") - F.col("ze_montant")).alias("amount_gap"),
    )
    i_shift = i.where(F.col("_i_date").isNotNull() & F.col("in_montant").isNotNull()).withColumn(
        "_cand", F.explode(F.array(F.date_add("_i_date", -1), F.date_add("_i_date", 1)))
    )
    by_day = i_shift.join(
        z.where(F.col("_z_date").isNotNull() & F.col("ze_montant").isNotNull()),
        [*same, i_shift["in_montant"] == z["ze_montant"], i_shift["_cand"] == z["_z_date"]],
        "inner",
    )
    day_pairs = by_day.select(
        *PAIR_KEYS,
        F.lit("day").alias("kind"),
        "in_day",
        "ze_day",
        "in_montant",
        "ze_montant",
        F.datediff("_z_date", "_i_date").alias("day_gap"),
        (F.col("in_montant") - F.col("ze_montant")).alias("amount_gap"),
    )
    return amount_pairs.unionByName(day_pairs)


def near_miss_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """IN-only and ZEBRA-only top-ups differing only in amount, or by exactly one day.

    Both sides of the pairing come from the detail, so it is staged once.
    """
    return near_miss(stage(spark, batch.reconcile_detail(spark, data_dir)))


# -- cleaned text -------------------------------------------------------------------------------


def conform_in_cleaned(in_raw: DataFrame, types: DataFrame) -> DataFrame:
    """IN rows conformed after cleaning: channel texts compared trimmed and case-blind,
    numbers reduced to digits with the country code, plans trimmed and upper-cased."""
    cleaned = in_raw.withColumns({"canal_recharge": folded("canal_recharge"), "channel_name": folded("channel_name")})
    keep_canals, rules = tuple(c.lower() for c in tp.ALWAYS_KEPT_IN_CANALS), R.load_rules(_cleaned_rules(types))
    if rules is None:
        kept = R.left_rules_by_join(cleaned, _cleaned_rules(types), "canal_recharge", "channel_name", keep_canals, "_label", "_keep").where("_keep")
        label = F.col("_label")
    else:
        canal, channel = F.col("canal_recharge"), F.col("channel_name")
        kept, label = cleaned.where(R.left_keep(rules, canal, channel, keep_canals)), R.left_label(rules, canal, channel)
    return kept.select(
        digits_only_number("msisdn", COUNTRY_CODE, LOCAL_NUMBER_LENGTH).alias("numero"),
        label.alias("type_recharge"),
        F.upper(clean_text("formule")).alias("formule"),
        F.col("montant").cast("double").alias("montant"),
        F.substring(clean_text("day"), 1, 4).alias("year"),
        F.substring(clean_text("day"), 5, 2).alias("month"),
        clean_text("day").alias("day"),
    )


def conform_zebra_cleaned(zebra_raw: DataFrame, types: DataFrame) -> DataFrame:
    """ZEBRA rows conformed after cleaning: codes compared trimmed and case-blind, the billing
    prefix stripped in any case with blanks around the dash, plans trimmed and upper-cased."""
    cleaned, rules = zebra_raw.withColumn("type_recharge", folded("type_recharge")), R.load_rules(_cleaned_rules(types))
    if rules is None:
        kept, label = R.right_rules_by_join(cleaned, _cleaned_rules(types), "type_recharge", "_label"), F.col("_label")
    else:
        code = F.col("type_recharge")
        kept, label = cleaned.where(R.right_keep(rules, code)), R.right_label(rules, code)
    plan = strip_leading_prefix(clean_text("formule"), tp.BILLING_PREFIXES, ignore_case=True, loose_dash=True)
    return kept.select(
        digits_only_number("msisdn", COUNTRY_CODE, LOCAL_NUMBER_LENGTH).alias("numero"),
        label.alias("type_recharge"),
        F.upper(clean_text(plan)).alias("formule"),
        F.col("montant_recharge").alias("montant"),
        F.substring(clean_text("day"), 1, 4).alias("year"),
        F.substring(clean_text("day"), 5, 2).alias("month"),
        clean_text("day").alias("day"),
    )


def _cleaned_rules(types: DataFrame) -> DataFrame:
    """The rule table with its channel texts and codes cleaned like the feeds'."""
    return types.withColumns({"in_canal": folded("in_canal"), "in_channels": F.transform("in_channels", folded), "zebra_code": folded("zebra_code")})


def reconcile_trimmed_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detail in which blanks, letter case and number formatting no longer cause false discrepancies."""
    f = tp.read_feeds(spark, data_dir)
    return tp.detail(conform_in_cleaned(f.in_raw, f.types), conform_zebra_cleaned(f.zebra_raw, f.types))


# -- multi-pass one-to-one matching -------------------------------------------------------------


def _leftovers(counts: DataFrame) -> DataFrame:
    """Per distinct conformed row and side, copies the exact pass left unmatched."""
    l, r = F.col(LEFT_COPIES), F.col(RIGHT_COPIES)
    m = F.least(l, r)
    return (
        counts.select(*tp.CONFORMED_COLUMNS, F.lit(tp.IN_SIDE).alias("side"), (l - m).alias("n"))
        .unionByName(counts.select(*tp.CONFORMED_COLUMNS, F.lit(tp.ZEBRA_SIDE).alias("side"), (r - m).alias("n")))
        .where(F.col("n") > 0)
    )


def _consume(rest: DataFrame, used: DataFrame) -> DataFrame:
    """Leftover copies minus the copies a pass used; ``used`` holds the seven columns, side and ``_used``."""
    u = used.groupBy(*[F.col(c).alias(f"_u_{c}") for c in tp.CONFORMED_COLUMNS], F.col("side").alias("_u_side")).agg(
        F.sum("_used").alias("_used")
    )
    cond = [rest[c].eqNullSafe(u[f"_u_{c}"]) for c in tp.CONFORMED_COLUMNS] + [rest["side"] == u["_u_side"]]
    j = rest.join(u, cond, "left")
    return j.select(*tp.CONFORMED_COLUMNS, "side", (F.col("n") - F.coalesce(F.col("_used"), F.lit(0))).alias("n")).where(
        F.col("n") > 0
    )


def _nearest_pass(rest: DataFrame) -> DataFrame:
    """Pair leftovers with equal subscriber, type, plan and day whose amounts are each other's nearest.

    Such two amounts are neighbours among all amounts of their key, so two
    windows over distinct amounts find them.  Of two equally near ones the
    lower counts as nearest.
    """
    keys = [*PAIR_KEYS, "day"]
    usable = rest.where(_keys_present(keys) & F.col("montant").isNotNull())
    order = Window.partitionBy(*keys).orderBy("montant")
    below, above = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(1, Window.unboundedFollowing)

    def other(pick, side: str, window) -> Column:
        return pick(F.when(F.col("side") != side, F.col("montant")), ignorenulls=True).over(window)

    def nearest(side: str) -> Column:
        low, high = other(F.last, side, below), other(F.first, side, above)
        return F.when(high.isNull() | (F.col("montant") - low <= high - F.col("montant")), low).otherwise(high)

    near = usable.withColumn("_near", F.when(F.col("side") == tp.IN_SIDE, nearest(tp.IN_SIDE)).otherwise(nearest(tp.ZEBRA_SIDE)))
    following = {f"_next_{c}": F.lead(c).over(order) for c in ("side", "montant", "_near", "n")}
    met = near.withColumns(following).where(
        (F.col("side") != F.col("_next_side")) & (F.col("_near") == F.col("_next_montant")) & (F.col("_next__near") == F.col("montant"))
    )
    is_in = F.col("side") == tp.IN_SIDE
    return met.select(
        *keys, F.when(is_in, F.col("montant")).otherwise(F.col("_next_montant")).alias("in_montant"),
        F.when(is_in, F.col("_next_montant")).otherwise(F.col("montant")).alias("ze_montant"), F.least("n", "_next_n").alias("copies"),
    )


def _amount_pass(rest: DataFrame) -> DataFrame:
    """Pair leftovers with equal subscriber, type, plan and day whatever the amount, in amount order.

    Each side's copies of a key, sorted by amount, occupy consecutive
    positions 1..n; position k of one side pairs with position k of the
    other.  A sweep over the interval ends of both sides (a window per key
    over distinct amounts, not over copies) yields each (IN amount, ZEBRA
    amount) pair with the number of positions they share.
    """
    keys = [*PAIR_KEYS, "day"]
    usable = rest.where(_keys_present(keys) & F.col("montant").isNotNull())
    by_side = Window.partitionBy(*keys, "side").orderBy("montant").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ends = usable.withColumn("_end", F.sum("n").over(by_side))
    sweep = Window.partitionBy(*keys).orderBy("_end", "side").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    at = ends.select(
        *keys,
        "_end",
        F.first(F.when(F.col("side") == tp.IN_SIDE, F.col("montant")), ignorenulls=True).over(sweep).alias("in_montant"),
        F.first(F.when(F.col("side") == tp.ZEBRA_SIDE, F.col("montant")), ignorenulls=True).over(sweep).alias("ze_montant"),
        F.coalesce(
            F.lag("_end").over(Window.partitionBy(*keys).orderBy("_end", "side")), F.lit(0).cast("long")
        ).alias("_start"),
    )
    seg = at.where(F.col("in_montant").isNotNull() & F.col("ze_montant").isNotNull() & (F.col("_end") > F.col("_start")))
    return seg.groupBy(*keys, "in_montant", "ze_montant").agg(F.sum(F.col("_end") - F.col("_start")).alias("copies"))


def _day_pass(rest: DataFrame) -> DataFrame:
    """Pair leftovers with equal subscriber, type, plan and amount booked at most one day apart, as many as possible.

    Each key's days are swept in order.  Copies left from the day before can
    pair with the other feed's today and expire after, so they go first: the
    earliest deadline first, which maximises the pairs on a line of days.
    The sweep sees one entry for each day, so its size is bounded by the
    calendar and not by the number of copies.
    """
    keys = [*PAIR_KEYS, "montant"]
    usable = rest.withColumn("_date", strict_date("day")).where(_keys_present(keys) & F.col("_date").isNotNull())
    copies = lambda side: F.coalesce(F.sum(F.when(F.col("side") == side, F.col("n"))), F.lit(0).cast("long"))
    days = usable.groupBy(*keys, "_date").agg(copies(tp.IN_SIDE).alias("in_n"), copies(tp.ZEBRA_SIDE).alias("ze_n"))
    swept = days.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct("_date", "in_n", "ze_n"))).alias("days"), F.sum("in_n").alias("in_n"), F.sum("ze_n").alias("ze_n"))
    pair = lambda in_date, ze_date, n: F.struct(in_date.alias("in_date"), ze_date.alias("ze_date"), n.alias("copies"))

    def next_day(state: Column, day: Column) -> Column:
        follows = F.coalesce(F.datediff(day["_date"], state["date"]) <= 1, F.lit(False))
        in_old, ze_old = (F.when(follows, state[name]).otherwise(0) for name in ("in_left", "ze_left"))
        late_ze, late_in = F.least(in_old, day["ze_n"]), F.least(ze_old, day["in_n"])
        same = F.least(day["in_n"] - late_in, day["ze_n"] - late_ze)
        found = F.array(pair(state["date"], day["_date"], late_ze), pair(day["_date"], state["date"], late_in), pair(day["_date"], day["_date"], same))
        return F.struct(
            day["_date"].alias("date"), (day["in_n"] - late_in - same).alias("in_left"), (day["ze_n"] - late_ze - same).alias("ze_left"),
            F.concat(state["pairs"], F.filter(found, lambda p: p["copies"] > 0)).alias("pairs"),
        )

    start = F.expr("struct(CAST(null AS date) AS date, 0L AS in_left, 0L AS ze_left, CAST(array() AS array<struct<in_date:date,ze_date:date,copies:bigint>>) AS pairs)")
    pairs = swept.where("in_n > 0 AND ze_n > 0").select(*keys, F.explode(F.aggregate("days", start, next_day)["pairs"]).alias("pair"))
    text = lambda name: F.date_format(F.col(f"pair.{name}"), "yyyyMMdd")
    return pairs.select(*keys, text("in_date").alias("in_day"), text("ze_date").alias("ze_day"), "pair.copies")


def multi_pass(conformed_in: DataFrame, conformed_zebra: DataFrame) -> DataFrame:
    """Match copies one to one in passes of loosening rules.

    Pass 1 pairs identical rows.  Pass 2 pairs leftovers with the same
    subscriber, type, plan and day whatever the amount: first amounts that are
    each other's nearest, then the others in order of amount.
    Pass 3 pairs leftovers with the same subscriber, type, plan and amount
    whose valid days are at most one day apart, as many as possible.  What is left is listed with pass
    null and ``unmatched_side``, the feed holding it.  ``copies`` counts identical pairs (or identical unmatched rows).
    Each pass's leftovers are checkpointed in the shared folder, so later
    passes neither recompute nor carry the earlier plans.
    """
    counts = tp.copy_counts(conformed_in, conformed_zebra)
    m = F.least(LEFT_COPIES, RIGHT_COPIES)
    exact = counts.where(m > 0).select(
        F.lit(1).alias("pass"), F.lit(None).cast("string").alias("unmatched_side"), *PAIR_KEYS,
        F.col("day").alias("in_day"), F.col("day").alias("ze_day"),
        F.col("montant").alias("in_montant"), F.col("montant").alias("ze_montant"),
        m.alias("copies"),
    )
    rest1 = _leftovers(counts).checkpoint()

    def used_by(pairs: DataFrame) -> DataFrame:
        sides = [pairs.select(*PAIR_KEYS, F.col(f"{name}_montant").alias("montant"), "day", F.lit(side).alias("side"), F.col("copies").alias("_used"))
                 for name, side in (("in", tp.IN_SIDE), ("ze", tp.ZEBRA_SIDE))]
        return sides[0].unionByName(sides[1]).withColumns({"year": F.substring("day", 1, 4), "month": F.substring("day", 5, 2)})

    near = _nearest_pass(rest1).checkpoint()
    rest_near = _consume(rest1, used_by(near)).checkpoint()
    ordered = _amount_pass(rest_near).checkpoint()
    rest2 = _consume(rest_near, used_by(ordered)).checkpoint()
    pairs2 = near.unionByName(ordered)

    pairs3 = _day_pass(rest2).checkpoint()
    used3 = pairs3.select(*PAIR_KEYS, "montant", F.col("in_day").alias("day"), F.lit(tp.IN_SIDE).alias("side"), F.col("copies").alias("_used")).unionByName(
        pairs3.select(*PAIR_KEYS, "montant", F.col("ze_day").alias("day"), F.lit(tp.ZEBRA_SIDE).alias("side"), F.col("copies").alias("_used"))
    ).select(*PAIR_KEYS, "montant", F.substring("day", 1, 4).alias("year"), F.substring("day", 5, 2).alias("month"), "day", "side", "_used")
    rest3 = _consume(rest2, used3)

    out2 = pairs2.select(F.lit(2).alias("pass"), F.lit(None).cast("string").alias("unmatched_side"), *PAIR_KEYS, F.col("day").alias("in_day"), F.col("day").alias("ze_day"), "in_montant", "ze_montant", "copies")
    out3 = pairs3.select(F.lit(3).alias("pass"), F.lit(None).cast("string").alias("unmatched_side"), *PAIR_KEYS, "in_day", "ze_day", F.col("montant").alias("in_montant"), F.col("montant").alias("ze_montant"), "copies")
    unmatched = rest3.select(
        F.lit(None).cast("int").alias("pass"), F.col("side").alias("unmatched_side"), *PAIR_KEYS,
        F.when(F.col("side") == tp.IN_SIDE, F.col("day")).alias("in_day"),
        F.when(F.col("side") == tp.ZEBRA_SIDE, F.col("day")).alias("ze_day"),
        F.when(F.col("side") == tp.IN_SIDE, F.col("montant")).alias("in_montant"),
        F.when(F.col("side") == tp.ZEBRA_SIDE, F.col("montant")).alias("ze_montant"),
        F.col("n").alias("copies"),
    )
    return exact.unionByName(out2).unionByName(out3).unionByName(unmatched)


def multi_pass_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-to-one matching in passes (exact, then amount, then day), with what stays unmatched."""
    shared_dir(spark)
    a, b = tp.conformed_sides(tp.read_feeds(spark, data_dir))
    return multi_pass(a, b)


# -- open items ---------------------------------------------------------------------------------


def open_items(detail: DataFrame) -> DataFrame:
    """Each one-sided top-up with the day the other feed recorded its counterpart, and how many days it stayed open.

    A counterpart has the same subscriber, type, plan and amount.  In day
    order, the k-th item of one feed pairs with the k-th of the other; the
    pair is one row, under the feed that came first.  Items without a
    counterpart stay open up to the last valid day of the detail; those
    without a valid day are open for an unknown time.
    """
    keys = [*PAIR_KEYS, "montant"]
    dated = detail.withColumn("_date", strict_date("day"))
    # One scalar: the last valid day, up to which open items are aged.
    as_of = F.lit(dated.agg(F.max("_date")).collect()[0][0]).cast("date")
    valid = dated.where(F.col("_date").isNotNull())
    place = F.row_number().over(Window.partitionBy(*keys, tp.SOURCE).orderBy("_date"))
    first = F.min(F.struct("_date", tp.SOURCE, "day")).alias("_first")
    pairs = valid.withColumn("_place", place).groupBy(*keys, "_place").agg(first, F.max("_date").alias("_last"), F.count("*").alias("_sides"))
    closed = F.col("_sides") == 2
    aged = pairs.select(
        F.col("_first")[tp.SOURCE].alias(tp.SOURCE),
        *keys,
        F.col("_first.day").alias("open_day"),
        F.when(closed, F.date_format("_last", "yyyyMMdd")).alias("close_day"),
        F.datediff(F.when(closed, F.col("_last")).otherwise(as_of), F.col("_first._date")).alias("days_open"),
        F.when(closed, F.lit("closed")).otherwise(F.lit("open")).alias("status"),
    )
    undated = dated.where(F.col("_date").isNull()).select(
        tp.SOURCE, *keys, F.col("day").alias("open_day"), F.lit(None).cast("string"), F.lit(None).cast("int"), F.lit("open")
    )
    return aged.union(undated)


def open_item_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long each unmatched top-up stayed open before a counterpart arrived on a later day.

    The detail is read twice (the aging cut-off, then the items), so it is staged once.
    """
    return open_items(stage(spark, batch.reconcile_detail(spark, data_dir)))
