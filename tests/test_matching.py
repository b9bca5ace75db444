"""Loose matching and estimates against brute-force versions on small made-up feeds."""

from __future__ import annotations

import math
import random
from datetime import date, timedelta

from fixtures import feeds_of, rows_of
from pyspark.sql import functions as F

from twinledger.plans import estimates, matching
from twinledger.plans import topup as tp


def _random_feeds(spark, seed: int, n: int = 150):
    """Made-up feeds with near misses: shifted days, changed amounts, copies, nulls."""
    rnd = random.Random(seed)
    start = date(2024, 1, 28)
    in_rows, ze_rows = [], []
    for _ in range(n):
        who = rnd.choice(["u1", "u2", "u3", "u4", None])
        amount = rnd.choice([100, 200, 500, None])
        plan = rnd.choice(["BASIC", "PLUS", None])
        d = start + timedelta(days=rnd.randint(0, 6))
        day = rnd.choice([d.strftime("%Y%m%d")] * 8 + ["", "2024-01-30", None])
        in_rows.append((who, "CA Wave", None, amount, plan, day))
        r = rnd.random()
        if r < 0.5:
            ze_rows.append((who, "W", None if amount is None else float(amount), plan, day))
        elif r < 0.65 and day and len(day) == 8 and day.isdigit():
            shifted = (d + timedelta(days=rnd.choice([-1, 1, 2]))).strftime("%Y%m%d")
            ze_rows.append((who, "W", None if amount is None else float(amount), plan, shifted))
        elif r < 0.8:
            ze_rows.append((who, "W", None if amount is None else amount + rnd.choice([0.5, 1.0, 1.5, 50.0]), plan, day))
        if rnd.random() < 0.1:
            in_rows.append(in_rows[-1])
    return feeds_of(spark, in_rows, ze_rows)


def _date(day):
    if day is None or len(day) != 8 or not day.isdigit():
        return None
    try:
        return date(int(day[:4]), int(day[4:6]), int(day[6:]))
    except ValueError:
        return None


def test_tolerance_and_near_miss_match_brute_force(spark):
    f = _random_feeds(spark, 7)
    a, b = tp.conformed_sides(f)
    detail = tp.detail(a, b).cache()
    rows = [r.asDict() for r in detail.collect()]

    def counterpart(x, y):
        return (
            x[tp.SOURCE] != y[tp.SOURCE]
            and None not in (x["numero"], x["type_recharge"], x["formule"], x["montant"], y["montant"])
            and (x["numero"], x["type_recharge"], x["formule"]) == (y["numero"], y["type_recharge"], y["formule"])
            and _date(x["day"]) is not None and _date(y["day"]) is not None
            and abs((_date(x["day"]) - _date(y["day"])).days) <= 1
            and abs(x["montant"] - y["montant"]) <= 1.0
        )

    kept = [x for x in rows if not any(counterpart(x, y) for y in rows)]
    got = rows_of(matching.clear_with_tolerance(detail))
    assert got == sorted((tuple(x[c] for c in tp.DETAIL_COLUMNS) for x in kept), key=lambda t: tuple((v is None, str(v)) for v in t))

    pairs = []
    for i in rows:
        if i[tp.SOURCE] != "IN" or None in (i["numero"], i["type_recharge"], i["formule"]):
            continue
        for z in rows:
            if z[tp.SOURCE] != "ZEBRA" or (i["numero"], i["type_recharge"], i["formule"]) != (z["numero"], z["type_recharge"], z["formule"]):
                continue
            if i["day"] is not None and i["day"] == z["day"] and None not in (i["montant"], z["montant"]) and i["montant"] != z["montant"]:
                pairs.append((i["numero"], i["type_recharge"], i["formule"], "amount", i["day"], z["day"], i["montant"], z["montant"], 0, i["montant"] - z["montant"]))
            di, dz = _date(i["day"]), _date(z["day"])
            if None not in (i["montant"], z["montant"]) and i["montant"] == z["montant"] and di and dz and abs((dz - di).days) == 1:
                pairs.append((i["numero"], i["type_recharge"], i["formule"], "day", i["day"], z["day"], i["montant"], z["montant"], (dz - di).days, 0.0))
    got_pairs = rows_of(matching.near_miss(detail))
    assert got_pairs == sorted(pairs, key=lambda t: tuple((v is None, str(v)) for v in t))
    detail.unpersist()


def test_multi_pass_conserves_copies_and_obeys_each_rule(spark):
    f = _random_feeds(spark, 11)
    a, b = tp.conformed_sides(f)
    out = matching.multi_pass(a, b).collect()
    matched = sum(r.copies for r in out if r["pass"] is not None)
    unmatched_in = sum(r.copies for r in out if r["pass"] is None and r.unmatched_side == "IN")
    unmatched_ze = sum(r.copies for r in out if r["pass"] is None and r.unmatched_side == "ZEBRA")
    # Every conformed copy is in exactly one pair or left unmatched, on each side.
    assert matched + unmatched_in == a.count()
    assert matched + unmatched_ze == b.count()
    for r in out:
        if r["pass"] == 1:
            assert (r.in_day, r.in_montant) == (r.ze_day, r.ze_montant)
        elif r["pass"] == 2:
            assert r.in_day == r.ze_day and r.in_montant != r.ze_montant
        elif r["pass"] == 3:
            assert r.in_montant == r.ze_montant and abs((_date(r.ze_day) - _date(r.in_day)).days) <= 1
    # Nothing left could still pair under pass 2's rule.
    left = [r for r in out if r["pass"] is None]
    keys_in = {(r.numero, r.type_recharge, r.formule, r.in_day) for r in left if r.unmatched_side == "IN" and r.in_montant is not None}
    keys_ze = {(r.numero, r.type_recharge, r.formule, r.ze_day) for r in left if r.unmatched_side == "ZEBRA" and r.ze_montant is not None}
    assert not {k for k in keys_in & keys_ze if None not in k}


def test_open_items_pair_in_day_order(spark):
    # Made-up top-ups: u1's 100 appears in IN on the 1st and in ZEBRA on the 3rd.
    f = feeds_of(
        spark,
        [("u1", "CA Wave", None, 100, "B", "20240101"), ("u2", "CA Wave", None, 200, "B", "20240102"), ("u2", "CA Wave", None, 200, "B", "5"),
         ("u4", "CA Wave", None, 400, "B", "20240101"), ("u4", "CA Wave", None, 400, "B", "20240102")],
        [("u1", "W", 100.0, "B", "20240103"), ("u3", "W", 300.0, "B", "20240104"), ("u4", "W", 400.0, "B", "20240104")],
    )
    a, b = tp.conformed_sides(f)
    rows = matching.open_items(tp.detail(a, b)).collect()
    items = {(r.numero, r[tp.SOURCE]): r for r in rows if r.days_open is not None}
    assert items[("u1", "IN")].close_day == "20240103" and items[("u1", "IN")].days_open == 2
    assert ("u1", "ZEBRA") not in items and items[("u3", "ZEBRA")].status == "open"
    assert [(r.open_day, r.status) for r in rows if r.days_open is None] == [("5", "open")]
    # One counterpart closes one of two items.
    assert {r.open_day: r.close_day for r in rows if r.numero == "u4"} == {"20240101": "20240104", "20240102": None}
    assert items[("u2", "IN")].status == "open" and items[("u2", "IN")].days_open == 2


def test_estimates_within_their_bounds(spark, small_dir):
    from twinledger.plans import batch

    detail = batch.reconcile_detail(spark, small_dir).cache()
    exact = {(r[0], r[1]): r[2] for r in detail.groupBy(tp.SOURCE, "day").agg(F.count_distinct("numero")).collect()}
    for r in estimates.approx_distinct_subscribers_with_gaps(spark, small_dir).collect():
        e = exact[(r[tp.SOURCE], r.day)]
        if e <= 100:
            assert r.subscribers == e
        else:
            assert abs(r.subscribers - e) <= 0.1 * e

    for r in estimates.approx_unmatched_amount_quantiles(spark, small_dir).collect():
        vals = sorted(
            x.montant for x in detail.where((F.col(tp.SOURCE) == r[tp.SOURCE]) & F.col("type_recharge").eqNullSafe(F.lit(r.type_recharge)) & F.col("montant").isNotNull()).collect()
        )
        assert len(vals) == r.rows
        for q, v in ((0.5, r.p50), (0.95, r.p95)):
            target = math.ceil(q * len(vals))
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert any(abs(k - target) <= 0.01 * len(vals) for k in ranks)

    # A sample of everything gives the gaps of the detail.
    full = estimates.sampled_gap_estimate(spark, small_dir, fraction=1.0).agg(F.sum("est_gap_cnt"), F.sum("cnt_high"), F.sum("sampled_rows")).collect()[0]
    in_only = detail.where(F.col(tp.SOURCE) == tp.IN_SIDE).count()
    assert tuple(full) == (2 * in_only - detail.count(), 2 * in_only - detail.count(), detail.count())
    detail.unpersist()


def test_forecast_recovers_a_weekly_pattern_on_held_out_days(spark):
    # Made-up series: weekday level times a slow trend, with the last week held out.
    start = date(2024, 1, 1)
    rows = []
    for t in range(56):
        d = start + timedelta(days=t)
        level = 100 + 40 * (d.weekday() >= 5)
        rows.append(("Recharge Wave", d, float(level * (1 + 0.002 * t)), level * 500.0))
    series = spark.createDataFrame(rows, "type_recharge string, _date date, cnt double, amount double")
    train = series.where(F.col("_date") < F.lit(start + timedelta(days=49)))
    pred = {r.day: r.forecast_cnt for r in estimates.forecast(train, horizon=7).collect()}
    truth = {(start + timedelta(days=t)).strftime("%Y%m%d"): rows[t][2] for t in range(49, 56)}
    errors = [abs(pred[k] - v) / v for k, v in truth.items()]
    assert max(errors) < 0.05


def test_sampled_gaps_lie_in_their_range(spark, data_root):
    import os

    folder = os.path.join(data_root, "sf0.01")
    key = lambda r: (r.year, r.month, r.type_recharge)
    exact = {key(r): r for r in estimates.sampled_gap_estimate(spark, folder, fraction=1.0).collect()}
    inside = groups = 0
    for seed in (1, 2, 3, 4):
        got = {key(r): r for r in estimates.sampled_gap_estimate(spark, folder, fraction=0.3, seed=seed).collect()}
        large = [k for k in exact if k in got and got[k].sampled_rows >= 30]
        groups += len(large)
        inside += sum(got[k].cnt_low <= exact[k].est_gap_cnt <= got[k].cnt_high for k in large)
    assert groups > 40 and inside / groups > 0.88


def _max_matching(in_days: list[int], ze_days: list[int]) -> int:
    """Largest one-to-one pairing of copies at most one day apart (augmenting paths)."""
    owner: dict[int, int] = {}

    def augment(i: int, seen: set) -> bool:
        for j, z in enumerate(ze_days):
            if abs(in_days[i] - z) <= 1 and j not in seen:
                seen.add(j)
                if j not in owner or augment(owner[j], seen):
                    owner[j] = i
                    return True
        return False

    return sum(augment(i, set()) for i in range(len(in_days)))


def test_day_pass_pairs_as_many_as_possible(spark):
    # Made-up leftovers, each case under a subscriber of its own, on alternating days, where
    # pairing IN with the next day first would leave pairs behind.
    cases = [
        [("IN", 2, 1), ("ZEBRA", 1, 1), ("ZEBRA", 3, 1), ("IN", 4, 1)],
        [("IN", 1, 3), ("ZEBRA", 2, 1), ("IN", 3, 2), ("ZEBRA", 4, 5), ("ZEBRA", 7, 2), ("IN", 8, 1)],
    ]
    rnd = random.Random(5)
    for _ in range(40):
        cases.append([(rnd.choice(["IN", "ZEBRA"]), rnd.randint(1, 9), rnd.randint(1, 3)) for _ in range(rnd.randint(1, 8))])
    rows = [(str(k), "T", "B", 5.0, f"2024010{d}", side, n) for k, case in enumerate(cases) for side, d, n in case]
    rest = spark.createDataFrame(rows, "numero string, type_recharge string, formule string, montant double, day string, side string, n long")
    got = matching._day_pass(rest).collect()
    for k, case in enumerate(cases):
        pairs = [row for row in got if row.numero == str(k)]
        in_days = [d for s, d, n in case if s == "IN" for _ in range(n)]
        ze_days = [d for s, d, n in case if s == "ZEBRA" for _ in range(n)]
        assert sum(row.copies for row in pairs) == _max_matching(in_days, ze_days)
        assert all(abs(int(row.in_day) - int(row.ze_day)) <= 1 for row in pairs)


def test_amount_pass_prefers_the_nearest_amounts(spark):
    f = feeds_of(
        spark,
        [("u1", "CA Wave", None, 100, "B", "20240101"), ("u1", "CA Wave", None, 500, "B", "20240101"),
         ("u2", "CA Wave", None, 100, "B", "20240101"), ("u2", "CA Wave", None, 101, "B", "20240101")],
        [("u1", "W", 500.5, "B", "20240101"), ("u2", "W", 99.0, "B", "20240101"), ("u2", "W", 900.0, "B", "20240101")],
    )
    out = matching.multi_pass(*tp.conformed_sides(f)).collect()
    got = {(r["pass"], r.numero, r.in_montant, r.ze_montant) for r in out}
    assert got == {(2, "u1", 500.0, 500.5), (None, "u1", 100.0, None), (2, "u2", 100.0, 99.0), (2, "u2", 101.0, 900.0)}


def test_forecast_follows_steady_growth(spark):
    # Made-up series that grows 3% a day, with one huge day.
    start = date(2024, 1, 1)
    rows = [("A", start + timedelta(days=t), round(1000 * 1.03**t), 5e9 if t == 40 else 7000 * 1.03**t) for t in range(67)]
    series = spark.createDataFrame(rows[:60], "type_recharge string, _date date, cnt long, amount double")
    got = {r.day: r for r in estimates.forecast(series).collect()}
    for _, day, cnt, amount in rows[60:]:
        row = got[day.strftime("%Y%m%d")]
        assert abs(row.forecast_cnt / cnt - 1) < 0.1 and abs(row.forecast_mnt / amount - 1) < 0.1


def test_trimmed_text_with_many_rules(spark, small_dir):
    f = tp.read_feeds(spark, small_dir)
    many = f.types.unionByName(spark.range(1000, 1300).selectExpr("id AS rule_no", "'none' AS label", "concat('made up ', id) AS in_canal", "CAST(null AS array<string>) AS in_channels", "concat('made up ', id) AS zebra_code"))
    few, joined = (tp.detail(matching.conform_in_cleaned(f.in_raw, t), matching.conform_zebra_cleaned(f.zebra_raw, t)) for t in (f.types, many))
    assert few.exceptAll(joined).isEmpty() and joined.exceptAll(few).isEmpty()


def test_forecast_ignores_a_stray_date_and_one_huge_day(spark):
    days = [("A", date(2024, 1, 1) + timedelta(days=k), 10, 100.0) for k in range(56)]
    series = spark.createDataFrame(days, "type_recharge string, _date date, cnt long, amount double")
    odd = series.union(spark.createDataFrame([("A", date(2025, 1, 1), 1, 1.0)], series.schema))
    odd = odd.withColumn("amount", F.when(F.col("_date") == date(2024, 2, 1), 1e9).otherwise(F.col("amount")))
    got = {r.day: r.forecast_mnt for r in estimates.forecast(odd).collect()}
    assert min(got) == "20240226" and all(abs(v - 100) < 10 for v in got.values())
