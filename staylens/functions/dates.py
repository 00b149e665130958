"""Date expressions: calendar spine, clamping, local booking dates."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def date_spine(spark: SparkSession, start: _dt.date, end: _dt.date) -> DataFrame:
    """One row per date in ``[start, end]`` with a 1-based ``day`` number.

    The spine has one row per day of the report window, a size fixed by the
    parameters rather than by the data, so it is safe to broadcast.
    """
    return spark.range(1).select(
        F.posexplode(F.sequence(F.lit(start), F.lit(end))).alias("pos", "date")
    ).select((F.col("pos") + 1).cast("int").alias("day"), "date")


def clamp_date(day: Column, as_of: _dt.date) -> Column:
    """The earlier of a date and ``as_of``; NULL stays NULL.

    Spark's ``least`` skips NULLs, so the NULL case is kept explicitly.
    """
    return F.when(day.isNotNull(), F.least(day, F.lit(as_of)))


def local_date(ts: Column, offset_minutes: int) -> Column:
    """The calendar date of a UTC instant shifted by a fixed offset.

    Assumes the session time zone is UTC (see ``staylens.session``).
    """
    return F.to_date(ts + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(offset_minutes)))
