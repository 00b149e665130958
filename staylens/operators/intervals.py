"""Interval operators: expansion to days, overlap, pairs and merged runs.

Intervals are pairs of ``DateType`` columns.  Every operator here expresses a
range condition through equi-joins or generators, so no plan contains a
nested-loop or Cartesian join:

* :func:`expand_days` turns an interval into one row per covered day
  (``explode(sequence(...))``), after clipping it to a window;
* :func:`overlap_days` counts the days two closed intervals share, which lets
  an equi-join on the owner key replace a calendar expansion;
* :func:`overlapping_pairs` finds intersecting intervals of one owner through
  an equi-join on (owner, time bucket), so work is proportional to the
  intervals that share a bucket rather than to all pairs of an owner;
* :func:`merge_runs` merges overlapping or touching intervals per owner.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_EPOCH = _dt.date(1970, 1, 1)


def clip(lo: Column, hi: Column, window_lo: _dt.date | None, window_hi: _dt.date | None):
    """Clip the closed interval ``[lo, hi]`` to a window; returns (lo, hi)."""
    if window_lo is not None:
        lo = F.greatest(lo, F.lit(window_lo))
    if window_hi is not None:
        hi = F.least(hi, F.lit(window_hi))
    return lo, hi


def expand_days(df: DataFrame, lo: Column, hi: Column, name: str = "date") -> DataFrame:
    """One row per day of the closed interval ``[lo, hi]``.

    Rows with a NULL bound or ``lo > hi`` produce nothing; they are filtered
    before ``sequence``, which would otherwise count backwards.
    """
    return (
        df.where(lo.isNotNull() & hi.isNotNull() & (lo <= hi))
        .withColumn(name, F.explode(F.sequence(lo, hi)))
    )


def overlap_days(lo1: Column, hi1: Column, lo2: Column, hi2: Column) -> Column:
    """Days shared by two closed intervals (zero or negative when disjoint)."""
    return F.datediff(F.least(hi1, hi2), F.greatest(lo1, lo2)) + F.lit(1)


def _bucket(day: Column, bucket_days: int) -> Column:
    return F.floor(F.datediff(day, F.lit(_EPOCH)) / F.lit(bucket_days)).cast("long")


def overlapping_pairs(
    df: DataFrame,
    owner: str,
    ident: str,
    lo: str,
    hi: str,
    carry: tuple[str, ...] = (),
    bucket_days: int = 7,
) -> DataFrame:
    """Unordered pairs of intervals of one owner that share at least one day.

    Each interval is listed under every time bucket it touches, and the
    self-join is an equi-join on ``(owner, bucket)``.  A pair is emitted only
    in the bucket that holds the first shared day, so it appears exactly once,
    with ``<ident>_a < <ident>_b``.  NULL or reversed intervals overlap nothing.
    Output: owner, ident_a, ident_b, each carried column with suffixes _a/_b,
    overlap_start, overlap_end, overlap_days.
    """
    valid = df.where(F.col(lo).isNotNull() & F.col(hi).isNotNull() & (F.col(lo) <= F.col(hi)))
    keep = [owner, ident, lo, hi, *carry]
    bucketed = valid.select(*keep).withColumn(
        "_bucket", F.explode(F.sequence(_bucket(F.col(lo), bucket_days), _bucket(F.col(hi), bucket_days)))
    )
    a = bucketed.select(*[F.col(c).alias(f"{c}_a") if c != owner else F.col(c) for c in keep], "_bucket")
    b = bucketed.select(*[F.col(c).alias(f"{c}_b") if c != owner else F.col(c) for c in keep], "_bucket")
    start = F.greatest(F.col(f"{lo}_a"), F.col(f"{lo}_b"))
    end = F.least(F.col(f"{hi}_a"), F.col(f"{hi}_b"))
    pairs = (
        a.join(b, [owner, "_bucket"])
        .where((F.col(f"{ident}_a") < F.col(f"{ident}_b")) & (start <= end))
        .where(F.col("_bucket") == _bucket(start, bucket_days))
    )
    return pairs.select(
        owner,
        F.col(f"{ident}_a"),
        F.col(f"{ident}_b"),
        *[F.col(f"{c}_{s}") for c in carry for s in ("a", "b")],
        start.alias("overlap_start"),
        end.alias("overlap_end"),
        (F.datediff(end, start) + 1).cast("int").alias("overlap_days"),
    )


def merge_runs(df: DataFrame, owner: str, lo: str, hi: str) -> DataFrame:
    """Merge each owner's closed intervals into maximal runs of consecutive days.

    Intervals that overlap or touch (one ends the day before the next starts)
    join one run.  Each interval becomes two boundary events, +1 on its first
    day and -1 on the day after its last, summed per (owner, day) together
    with the number of intervals starting that day.  That aggregation is
    combined map-side, so an owner with a huge number of intervals shrinks to
    at most two rows per calendar day before anything is ordered.  A running
    sum over those rows is the number of intervals covering each event day: a
    run starts where it leaves 0 and ends the day before it returns to 0.
    Touching intervals cancel on the shared boundary day and so stay one run.
    Output: owner, span_start, span_end, days, members (intervals in the run).
    """
    valid = df.where(F.col(lo).isNotNull() & F.col(hi).isNotNull() & (F.col(hi) >= F.col(lo)))
    events = valid.select(
        owner,
        F.explode(
            F.array(
                F.struct(F.col(lo).alias("day"), F.lit(1).alias("delta"), F.lit(1).alias("starts")),
                F.struct(F.date_add(F.col(hi), 1).alias("day"), F.lit(-1).alias("delta"),
                         F.lit(0).alias("starts")),
            )
        ).alias("e"),
    ).select(owner, "e.day", "e.delta", "e.starts")
    per_day = (
        events.groupBy(owner, "day")
        .agg(F.sum("delta").alias("delta"), F.sum("starts").alias("starts"))
        .where((F.col("delta") != 0) | (F.col("starts") > 0))
    )
    ordered = Window.partitionBy(owner).orderBy("day")
    upto = ordered.rowsBetween(Window.unboundedPreceding, 0)
    covered = per_day.withColumn("_cover", F.sum("delta").over(upto))
    opens = (F.col("_cover") > 0) & (F.col("_cover") == F.col("delta"))
    runs = covered.withColumn("_opens", opens).withColumn(
        "_run", F.sum(F.col("_opens").cast("int")).over(upto)
    )
    return runs.groupBy(owner, "_run").agg(
        F.min(F.when(F.col("_opens"), F.col("day"))).alias("span_start"),
        F.date_sub(F.max(F.when(F.col("_cover") == 0, F.col("day"))), 1).alias("span_end"),
        F.sum("starts").alias("members"),
    ).select(
        owner,
        "span_start",
        "span_end",
        (F.datediff("span_end", "span_start") + 1).cast("int").alias("days"),
        "members",
    )
