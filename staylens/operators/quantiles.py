"""Exact quantiles without gathering a column into one task.

Spark's exact ``percentile`` aggregate holds every distinct value of a group in
one task's memory.  :func:`exact_quantiles` instead range-partitions the values,
numbers them inside each sorted partition, offsets the numbers by the counts of
the partitions before it, and picks the few rows at the positions the
quantile definition needs.  Only the per-partition counts (one row per
partition) are combined in one place.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.session import checkpoint_root

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def ranked_values(values: DataFrame, column: str, partitions: int | None = None) -> DataFrame:
    """Non-NULL values of ``column`` with their 1-based ascending position.

    Output columns: ``v`` (double), ``pos`` (bigint), ``n`` (bigint, the number
    of non-NULL values).
    """
    spark = values.sparkSession
    checkpoint_root(spark)
    if partitions is None:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    vals = values.select(F.col(column).cast("double").alias("v")).where(F.col("v").isNotNull())
    # Positions come from the physical order after the range shuffle, so the
    # numbered rows are materialised once and reused by both branches below.
    numbered = (
        vals.repartitionByRange(partitions, "v")
        .sortWithinPartitions("v")
        .withColumn("_mid", F.monotonically_increasing_id())
        .select(
            "v",
            F.shiftright(F.col("_mid"), _LOCAL_BITS).alias("_part"),
            F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)).alias("_local"),
        )
        .checkpoint(eager=True)
    )
    counts = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_cnt"))
    # one row per partition: a bounded, tiny table
    offsets = counts.select(
        "_part",
        (F.sum("_cnt").over(Window.orderBy("_part")) - F.col("_cnt")).alias("_offset"),
        F.sum("_cnt").over(Window.partitionBy()).alias("n"),
    )
    return numbered.join(F.broadcast(offsets), "_part").select(
        "v", (F.col("_offset") + F.col("_local") + 1).alias("pos"), "n"
    )


def exact_quantiles(
    values: DataFrame, column: str, probabilities: Sequence[float], names: Sequence[str]
) -> DataFrame:
    """The exact p-quantiles of ``column`` (NULLs ignored) as (name, q) rows.

    The p-quantile of n sorted values lies at ``h = 1 + (n - 1) * p`` and is
    ``x[floor(h)] + (h - floor(h)) * (x[floor(h) + 1] - x[floor(h)])``, the
    linear interpolation also used by R's default and by Spark's
    ``percentile``.  There are no rows when there are no values; use
    :func:`pivot_named` for one row with a column per quantile.
    """
    ranked = ranked_values(values, column)
    wanted = F.explode(
        F.array(*[F.struct(F.lit(nm).alias("name"), F.lit(float(p)).alias("p"))
                  for nm, p in zip(names, probabilities)])
    )
    # positions needed per quantile: floor(h) and floor(h) + 1 (a bounded list)
    needs = (
        ranked.select("n").limit(1)
        .select("n", wanted.alias("w"))
        .select("w.name", "n", (F.lit(1.0) + (F.col("n") - 1) * F.col("w.p")).alias("h"))
        .select("name", "n", "h", F.floor("h").cast("bigint").alias("lo_pos"))
    )
    lo = needs.join(ranked.select(F.col("pos").alias("lo_pos"), F.col("v").alias("lo_v")), "lo_pos")
    both = lo.join(
        ranked.select((F.col("pos") - 1).alias("lo_pos"), F.col("v").alias("hi_v")),
        "lo_pos",
        "left",
    )
    q = both.select(
        "name",
        (
            F.col("lo_v")
            + (F.col("h") - F.col("lo_pos")) * (F.coalesce(F.col("hi_v"), F.col("lo_v")) - F.col("lo_v"))
        ).alias("q"),
    )
    return q


def pivot_named(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """Turn (name, q) rows into one row with a column per name (NULL if absent)."""
    pivot = rows.groupBy().pivot("name", list(names)).agg(F.first("q"))
    return pivot.select(*[F.col(n).cast("double").alias(n) for n in names])
