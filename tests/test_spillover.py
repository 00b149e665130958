"""Spillover to neighbours against least squares with a column for every hotel and date."""

import datetime as dt
import random

import numpy as np
import pytest

from staylens.config import DEFAULT_PARAMS
from staylens.plans.outcomes import enrolment_spillover

FIRST = dt.date(2018, 7, 1)
DAYS = 12


def test_matches_least_squares_with_dummy_columns(spark):
    # made-up hotels: hub 1 has four clusters, hub 2 two, and in hub 3 nobody enrols
    rng = random.Random(4)
    cluster_hub = {1: 1, 2: 1, 3: 1, 4: 1, 5: 2, 6: 2, 7: 3, 8: 3}
    homes = [(100 * c + n, c, hub) for c, hub in cluster_hub.items() for n in range(rng.randrange(4, 8))]
    homes += [(999, None, None)]
    day = lambda n: FIRST + dt.timedelta(n)
    subs = [(hotel, day(start), day(start + rng.randrange(9))) for hotel, c, hub in homes if hub in (1, 2) and hotel % 100 < 2
            for start in (rng.randrange(-2, 6), rng.randrange(4, DAYS))]
    subs += [(102, None, day(3)), (999, day(0), day(3))]
    nights = [(hotel, day(n), rng.choice([None, 50.0 * rng.random() + hotel / 10]))
              for hotel, *_ in homes for n in range(DAYS) if rng.random() < 0.8]
    hotels = spark.createDataFrame(homes, "hotel_id long, cluster_id long, hub_id long")
    found = {r["hub_id"]: r for r in enrolment_spillover(
        hotels.select("hotel_id"), hotels, spark.createDataFrame(subs, "hotel_id long, start_date date, end_date date"),
        spark.createDataFrame(nights, "hotel_id long, date date, rev double"),
        DEFAULT_PARAMS.with_as_of(day(DAYS - 1)),
    ).collect()}
    assert set(found) == {1, 2, 3} and found[3]["spillover"] is None and found[3]["std_error"] is None
    ever, earned = {s[0] for s in subs}, {(h, d): rev or 0 for h, d, rev in nights}
    for hub in (1, 2):
        seen = [(h, c) for h, c, its in homes if its == hub and h not in ever]
        x, y, fixed, cluster = [], [], [], []
        for n, (hotel, c) in enumerate(seen):
            near = [h for h, other, _ in homes if other == c]
            for d in range(DAYS):
                x.append(np.mean([any(s[0] == h and s[1] and s[1] <= day(d) <= s[2] for s in subs) for h in near]))
                y.append(earned.get((hotel, day(d)), 0))
                fixed.append([*(n == m for m in range(len(seen))), *(d == m for m in range(DAYS))])
                cluster.append(c)
        x, y, fixed, cluster = np.array(x), np.array(y), np.array(fixed, float), np.array(cluster)
        slope = np.linalg.lstsq(np.column_stack([x, fixed]), y, rcond=None)[0][0]
        r = x - fixed @ np.linalg.lstsq(fixed, x, rcond=None)[0]
        left = y - slope * x
        e = left - fixed @ np.linalg.lstsq(fixed, left, rcond=None)[0]
        error = np.sqrt(sum((r * e)[cluster == c].sum() ** 2 for c in set(cluster))) / (r @ r)
        assert found[hub]["hotels"] == len(seen) and found[hub]["spillover"] == pytest.approx(slope)
        assert found[hub]["std_error"] == (pytest.approx(error) if hub == 1 else None)
