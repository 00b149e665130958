"""A small hand-computed portfolio: eight hotels, three cities, one hub.

All rows are made up for the tests.  Report window 2018-07-01 .. 2018-07-04.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from staylens.config import ReportParams
from staylens.schemas import schema_of
from staylens.sources.tables import FrameTables

D = dt.date
PARAMS = ReportParams(start=D(2018, 7, 1), as_of=D(2018, 7, 4))


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


def money(x):
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.01"))


ENUMS = [
    ("agreements", "agreement_type", 5, "lease"), ("agreements", "agreement_type", 6, "managed"),
    ("hotels", "status", 2, "live"), ("hotels", "status", 5, "closed"),
]
HUBS = [(1, "North")]
CITIES = [(1, "Alpha", 1), (2, "Beta", 1), (3, "Gamma", None)]
CLUSTERS = [(1, "A", 1), (2, "B", 2), (3, "G", 3)]
HOTELS = [
    (1, "P1", "Inn", 2, 1, 1), (2, "P2", "TownHouse", 2, 5, 1), (3, "P3", "Lodge", 2, 5, 1),
    (4, "P4", "Plaza", 2, 5, 2), (5, "P5", "Court", 2, 5, 2), (6, "P6", "Rest", 2, 1, None),
    (7, "P7", "Shut", 1, 1, 1), (8, "P8", "Vista", 2, 1, 3),
]
AGREEMENTS = [(1, 5, 10), (2, 4, 10)]
DETAILS = [
    (1, 1, D(2018, 1, 1), D(2018, 7, 4)), (2, 2, D(2018, 1, 1), D(2018, 12, 31)),
    (3, 1, D(2018, 1, 1), D(2018, 12, 31)), (4, 1, D(2018, 7, 4), D(2018, 12, 31)),
    (5, 1, D(2018, 1, 1), D(2018, 7, 3)), (8, 1, D(2018, 1, 1), D(2018, 12, 31)),
]
TAGGINGS = [
    (1, 3, "frontier_communication", ts("2018-01-01 00:00:00")),
    (2, 3, "frontier_communication", ts("2018-02-01 00:00:00")),
    (3, 1, "other", ts("2018-03-01 00:00:00")),
]
# id, hotel, checkin, checkout, selling, amount, discount, status, source, created
_BOOKINGS = [
    (1, 1, D(2018, 7, 1), D(2018, 7, 4), None, 3300, 300, 1, 17, "2018-06-30 18:30:00"),
    (2, 1, D(2018, 7, 3), D(2018, 7, 6), 1500, 9999, None, 2, 21, "2018-07-03 00:00:00"),
    (3, 1, D(2018, 7, 2), D(2018, 7, 3), 5000, 5000, 0, 3, 17, "2018-07-02 00:00:00"),
    (4, 4, D(2018, 7, 2), D(2018, 7, 4), 2000, 2000, 0, 1, 12, "2018-07-02 00:00:00"),
    (5, 4, D(2018, 7, 2), D(2018, 7, 3), 700, 700, 0, 1, 12, "2018-07-01 18:29:00"),
    (6, 4, D(2018, 7, 4), D(2018, 7, 5), 400, 400, 0, 1, 99, "2018-07-03 00:00:00"),
    (7, 4, D(2018, 7, 3), D(2018, 7, 3), 900, 900, 0, 1, 12, "2018-07-03 00:00:00"),
    (8, 6, D(2018, 7, 1), D(2018, 7, 2), 800, 800, 0, 1, 17, "2018-07-01 00:00:00"),
    (9, 8, D(2018, 7, 4), D(2018, 7, 5), 600, 600, 0, 1, 23, "2018-07-04 00:00:00"),
]
SUBSCRIPTIONS = [
    (1, 1, D(2018, 7, 1), D(2018, 7, 4), Decimal("10.00"), "active", ts("2018-06-01 00:00:00")),
    (2, 1, D(2018, 7, 3), D(2018, 7, 9), Decimal("5.00"), "active", ts("2018-06-01 00:00:00")),
    (3, 4, D(2018, 7, 2), D(2018, 7, 4), Decimal("10.00"), "active", ts("2018-06-01 00:00:00")),
    (4, 6, D(2018, 7, 1), D(2018, 7, 1), Decimal("10.00"), "expired", ts("2018-06-01 00:00:00")),
    (5, 8, D(2018, 7, 4), D(2018, 7, 4), Decimal("10.00"), "active", ts("2018-06-01 00:00:00")),
]
OFFERS = [
    (1, 0.10, "7000", "50"), (1, 0.05, "7000", "10"), (2, 0.10, "7000", "10"), (3, 0.10, "7000", "10"),
    (4, 0.10, "3500", "100"), (7, 0.10, "7000", "10"), (8, 0.10, "0", "10"),
]
SHEET = [
    (1, "code", "note", "flag"), (2, "P1", "", "0"), (3, "P2", "", "1"), (4, "P3", "", "0"),
    (5, "P4", "", "0"), (6, "P5", "", None), (7, "P8", "", "0"),
]


def booking_rows(rows=_BOOKINGS, version_time="2018-07-05 00:00:00"):
    return [
        (i, h, ci, co, money(s), money(a), money(d), st, src, ts(c), ts(version_time))
        for (i, h, ci, co, s, a, d, st, src, c) in rows
    ]


def frames(spark: SparkSession, **overrides) -> FrameTables:
    """The golden tables as DataFrames; keyword arguments replace a table's rows."""
    rows = {
        "hubs": HUBS, "cities": CITIES, "clusters": CLUSTERS, "enums": ENUMS, "hotels": HOTELS,
        "agreements": AGREEMENTS, "hotel_agreement_details": DETAILS, "taggings": TAGGINGS,
        "bookings": booking_rows(), "subscriptions": SUBSCRIPTIONS, "offers": OFFERS,
        "property_sheet": SHEET,
    }
    rows.update(overrides)
    return FrameTables(spark, **{k: spark.createDataFrame(v, schema_of(k)) for k, v in rows.items()})
