"""Sketch-based estimates stay within their promised error of the exact counts."""

import math
import os

from pyspark.sql import functions as F

from staylens import jobs


def test_city_participation_estimate(spark, data_root):
    src = os.path.join(data_root, "sf0.01")
    est = {r["city_name"]: (r["n_estimate"], r["rev"]) for r in jobs.approx_city_participation(spark, src).collect()}
    exact = {r["city_name"]: (r["n"], r["rev"]) for r in jobs.city_participation(spark, src).collect()}
    assert est.keys() == exact.keys()
    for city, (n, rev) in exact.items():
        assert est[city][1] == rev or math.isclose(est[city][1], rev, rel_tol=1e-9)
        if n <= 100:
            assert est[city][0] == n
        else:
            assert abs(est[city][0] - n) <= 0.15 * n


def test_daily_booked_hotels_estimate(spark, data_root):
    src = os.path.join(data_root, "sf0.01")
    est = {r["date"]: r["hotels_estimate"] for r in jobs.approx_daily_booked_hotels(spark, src).collect()}
    exact = {r["date"]: r["n"] for r in jobs.nightly_revenue(spark, src).groupBy("date").agg(
        F.count_distinct("hotel_id").alias("n")).collect()}
    assert est.keys() == exact.keys()
    close = sum(abs(est[d] - n) <= 0.05 * n for d, n in exact.items())
    assert close >= 0.95 * len(exact)
    assert all(abs(est[d] - n) <= 0.15 * n for d, n in exact.items())


def test_revenue_quantiles_have_tolerated_ranks(spark, data_root):
    src = os.path.join(data_root, "sf0.01")
    values = {}
    for r in jobs.city_daily_revenue(spark, src).select("city_name").distinct().collect():
        values[r[0]] = []
    nightly = jobs.nightly_revenue(spark, src).where(F.col("rev").isNotNull())
    cities = jobs.hotel_directory(spark, src).select("hotel_id", "city_name")
    for r in nightly.join(cities, "hotel_id").select("city_name", "rev").collect():
        values.setdefault(r[0], []).append(r[1])
    for r in jobs.approx_revenue_quantiles(spark, src).collect():
        vals = sorted(values[r["city_name"]])
        assert r["rows"] == len(vals)
        for q, v in ((0.1, r["p10"]), (0.5, r["p50"]), (0.9, r["p90"])):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            target = math.ceil(q * len(vals))
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * len(vals) + 1
