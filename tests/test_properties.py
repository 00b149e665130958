"""Laws of the interval, change-log and quantile operators, on generated rows."""

import datetime as dt

import numpy as np
import pytest
from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from staylens.operators.changelog import latest_versions
from staylens.operators.intervals import expand_days, merge_runs, overlap_days, overlapping_pairs
from staylens.operators.quantiles import exact_quantiles, pivot_named

BASE = dt.date(2018, 7, 1)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

intervals = st.lists(
    st.tuples(st.integers(0, 4), st.integers(-3, 40), st.integers(-3, 40)), min_size=0, max_size=25
)


def _rows(spark, data):
    rows = [(i, owner, BASE + dt.timedelta(days=a), BASE + dt.timedelta(days=b)) for i, (owner, a, b) in enumerate(data)]
    return spark.createDataFrame(rows, "id bigint, owner bigint, lo date, hi date")


@SETTINGS
@given(data=intervals)
def test_overlapping_pairs_equal_brute_force(spark, data):
    df = _rows(spark, data)
    got = sorted((r["id_a"], r["id_b"], r["overlap_days"]) for r in
                 overlapping_pairs(df, "owner", "id", "lo", "hi", bucket_days=3).collect())
    expected = []
    for i, (o1, a1, b1) in enumerate(data):
        for j, (o2, a2, b2) in enumerate(data):
            if i < j and o1 == o2 and a1 <= b1 and a2 <= b2 and max(a1, a2) <= min(b1, b2):
                expected.append((i, j, min(b1, b2) - max(a1, a2) + 1))
    assert got == sorted(expected)


@SETTINGS
@given(data=intervals)
def test_merged_runs_cover_the_same_days_and_never_touch(spark, data):
    df = _rows(spark, data)
    runs = merge_runs(df, "owner", "lo", "hi").collect()
    covered = {(o, BASE + dt.timedelta(days=d)) for (o, a, b) in data if a <= b for d in range(a, b + 1)}
    from_runs = set()
    for r in runs:
        d = r["span_start"]
        while d <= r["span_end"]:
            from_runs.add((r["owner"], d))
            d += dt.timedelta(days=1)
    assert from_runs == covered
    by_owner = {}
    for r in runs:
        by_owner.setdefault(r["owner"], []).append((r["span_start"], r["span_end"]))
    for spans in by_owner.values():
        spans.sort()
        for (a1, b1), (a2, b2) in zip(spans, spans[1:]):
            assert a2 > b1 + dt.timedelta(days=1)
    assert sum(r["members"] for r in runs) == sum(1 for (_, a, b) in data if a <= b)


@SETTINGS
@given(data=intervals, w=st.tuples(st.integers(0, 20), st.integers(0, 30)))
def test_overlap_formula_equals_expansion(spark, data, w):
    lo, hi = BASE + dt.timedelta(days=min(w)), BASE + dt.timedelta(days=max(w))
    df = _rows(spark, data)
    formula = df.select(
        "id", F.greatest(overlap_days(F.col("lo"), F.col("hi"), F.lit(lo), F.lit(hi)), F.lit(0)).alias("n")
    )
    expanded = expand_days(df, F.greatest("lo", F.lit(lo)), F.least("hi", F.lit(hi))).groupBy("id").count()
    a = {r["id"]: r["n"] for r in formula.collect() if r["n"] > 0}
    b = {r["id"]: r["count"] for r in expanded.collect()}
    assert a == b


@SETTINGS
@given(values=st.lists(st.one_of(st.none(), st.floats(-1e6, 1e6, allow_nan=False)), max_size=60))
def test_exact_quantiles_match_linear_interpolation(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "rev double")
    q = pivot_named(exact_quantiles(df, "rev", [0.25, 0.5, 0.75], ["a", "b", "c"]), ["a", "b", "c"]).collect()[0]
    present = [v for v in values if v is not None]
    if not present:
        assert tuple(q) == (None, None, None)
    else:
        expected = np.quantile(np.array(present), [0.25, 0.5, 0.75], method="linear")
        assert list(q) == pytest.approx(list(expected), rel=1e-9, abs=1e-6)


@SETTINGS
@given(versions=st.lists(st.tuples(st.integers(0, 5), st.integers(0, 1000), st.integers(0, 9)),
                         max_size=40, unique_by=lambda t: (t[0], t[1])))
def test_latest_version_is_order_and_partition_independent(spark, versions):
    rows = [(k, v, p) for k, v, p in versions]
    df = spark.createDataFrame(rows, "id bigint, version bigint, payload bigint")
    expected = {}
    for k, v, p in rows:
        if k not in expected or v > expected[k][0]:
            expected[k] = (v, p)
    for frame in (df, df.repartition(3), df.orderBy(F.rand(7)).coalesce(1)):
        got = {r["id"]: (r["version"], r["payload"]) for r in latest_versions(frame, "id", "version").collect()}
        assert got == expected


def test_nightly_shares_sum_back_to_net_value(spark):
    from staylens.plans.revenue import booking_nights
    from tests.golden import booking_rows
    from staylens.schemas import schema_of
    current = spark.createDataFrame(booking_rows(), schema_of("bookings"))
    nights = booking_nights(current).groupBy("booking_id").agg(F.sum("nightly_rev").alias("s"))
    net = {1: 3000.0, 2: 1500.0, 4: 2000.0, 5: 700.0, 6: 400.0, 8: 800.0, 9: 600.0}
    assert {r["booking_id"]: pytest.approx(r["s"]) for r in nights.collect()} == net


def test_every_live_hotel_has_one_category(spark, data_root):
    from staylens import jobs
    src = f"{data_root}/odd"
    cats = jobs.hotel_categories(spark, src)
    assert cats.count() == cats.select("hotel_id").distinct().count() == jobs.live_hotels(spark, src).count()


def _mostly(values):
    """Values, NULL one time in four."""
    return st.one_of(st.none(), values, values, values)


stays = st.lists(
    st.tuples(
        st.sampled_from([1, 1, 1, 2, 3]),  # hotel 1 holds most bookings
        st.integers(0, 30), st.integers(-1, 6),  # checkin offset, nights
        _mostly(st.integers(0, 900)), _mostly(st.integers(0, 50)),
        st.sampled_from([1, 2, 2, 3]), st.sampled_from([12, 17, 21, 23, 5, None]),
        st.integers(-3 * 24, 2 * 24),  # booking time in hours from checkin
        st.booleans(),  # amount present
    ),
    min_size=5,
    max_size=40,
)
periods = st.lists(
    st.tuples(
        st.sampled_from([1, 1, 2, 3]), _mostly(st.integers(0, 20)), _mostly(st.integers(-5, 40)),
        st.sampled_from(["active", "active", "expired", "Active"]),
    ),
    min_size=1,
    max_size=8,
)
# a case that certainly attributes: two identical stays and a stay without any price
ATTRIBUTING = (
    [(1, 2, 3, 300, 30, 1, 17, 0, True), (1, 2, 3, 300, 30, 1, 17, 0, True),
     (2, 5, 2, None, None, 2, 12, -20, False), (1, 10, 4, None, 10, 2, 21, 30, True)],
    [(1, 0, 20, "active"), (2, 1, 10, "active"), (1, 3, 2, "active")],
)


@SETTINGS
@given(bookings=stays, subs=periods)
@example(bookings=ATTRIBUTING[0], subs=ATTRIBUTING[1])
def test_attributed_revenue_equals_per_booking_sum(spark, bookings, subs):
    from decimal import Decimal

    from staylens.config import DEFAULT_PARAMS as P
    from staylens.plans.delivery import attributed_revenue
    from staylens.schemas import schema_of

    day0 = dt.date(2018, 8, 20)
    b_rows, s_rows = [], []
    for i, (h, ci, n, sell, disc, status, source, hours, has_amount) in enumerate(bookings):
        checkin = day0 + dt.timedelta(days=ci)
        created = dt.datetime.combine(checkin, dt.time()) + dt.timedelta(hours=hours)
        price = None if sell is None else Decimal(sell)
        amount = Decimal(100) if has_amount else None
        b_rows.append((i, h, checkin, checkin + dt.timedelta(days=n), price, amount,
                       None if disc is None else Decimal(disc), status, source, created, created))
    for i, (h, lo, length, status) in enumerate(subs):
        start = None if lo is None else day0 + dt.timedelta(days=lo)
        end = None if start is None or length is None else start + dt.timedelta(days=length)
        s_rows.append((i, h, start, end, Decimal("5.00"), status, None))
    current = spark.createDataFrame(b_rows, schema_of("bookings"))
    subscriptions = spark.createDataFrame(s_rows, schema_of("subscriptions"))
    geo_hotels = spark.createDataFrame([(1,), (2,)], "hotel_id bigint")  # hotel 3 has no city

    expected = {}
    for sid, h, start, end, _, status, _ in s_rows:
        if status != "active" or start is None or end is None or h == 3:
            continue
        lo, hi = start, min(end, P.as_of)
        counted, total = False, None
        for _, bh, ci, co, sell, amount, disc, bstat, src, created, _ in b_rows:
            booked_on = (created + dt.timedelta(minutes=330)).date()
            if bh != h or bstat not in (1, 2) or src not in (12, 17, 21, 23) or co <= ci or booked_on < lo:
                continue
            shared = (min(co - dt.timedelta(days=1), hi) - max(ci, lo)).days + 1
            if shared <= 0:
                continue
            counted = True
            price = sell if sell is not None else amount
            if price is not None:
                total = (total or 0) + (price - (disc or 0)) / (co - ci).days * shared
        if counted and lo <= hi:
            expected[sid] = (h, None if total is None else float(total))
    got = {r["subscription_id"]: (r["hotel_id"], r["rev"])
           for r in attributed_revenue(subscriptions, current, geo_hotels).collect()}
    assert got.keys() == expected.keys()
    for sid, (h, rev) in expected.items():
        assert got[sid][0] == h
        assert (got[sid][1] is None) == (rev is None)
        if rev is not None:
            assert got[sid][1] == pytest.approx(rev, rel=1e-9, abs=1e-6)
