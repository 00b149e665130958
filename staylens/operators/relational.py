"""Joins with explicit NULL rules, code decoding, totals and stage counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join in which a NULL key matches a NULL key (``<=>``).

    Used where a missing city or hub is a group of its own that must meet the
    same group in another table.  The right side's copies of the keys are
    dropped.
    """
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"_r_{k}")
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = c if cond is None else cond & c
    out = left.join(renamed, cond, how)
    return out.drop(*[f"_r_{k}" for k in keys])


def decode_enum(
    df: DataFrame,
    enums: DataFrame,
    table_name: str,
    column_name: str,
    code: Column,
    label: str,
) -> DataFrame:
    """Attach the label of a coded column; unknown codes get NULL.

    Labels are scoped by table and column name, so a key reused in another
    scope never applies.  The code dictionary has a fixed size, so it is
    broadcast.
    """
    scope = (
        enums.where((F.col("table_name") == table_name) & (F.col("column_name") == column_name))
        .select(F.col("enum_key").alias(f"_{label}_key"), F.col("enum_val").alias(label))
    )
    return df.join(F.broadcast(scope), code == F.col(f"_{label}_key"), "left").drop(
        f"_{label}_key"
    )


def with_total_row(df: DataFrame, label: str, measure: str, total_label: str) -> DataFrame:
    """Counts per non-NULL ``label`` plus a total row labelled ``total_label``.

    A ``rollup`` computes the groups and the grand total in one aggregation;
    an empty input yields no rows.
    """
    rolled = (
        df.where(F.col(label).isNotNull())
        .rollup(label)
        .agg(F.count(F.lit(1)).alias(measure), F.grouping(label).alias("_total"))
    )
    return rolled.select(
        F.when(F.col("_total") == 1, F.lit(total_label)).otherwise(F.col(label)).alias(label),
        F.col(measure).cast("bigint").alias(measure),
    ).where(F.col(measure) > 0)


def stage_row_counts(stages: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """One row per named stage with its row count, in the given order."""
    frames = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("stage"), F.col("row_count").cast("bigint")
        )
        for name, df in stages
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def membership_flag(df: DataFrame, keys: DataFrame, on: str, flag: str) -> DataFrame:
    """Add a boolean ``flag`` telling whether ``df[on]`` occurs in ``keys[on]``.

    Rows are never multiplied: the key set is made distinct first.
    """
    marks = keys.select(on).where(F.col(on).isNotNull()).distinct().withColumn(flag, F.lit(True))
    return df.join(marks, on, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))
