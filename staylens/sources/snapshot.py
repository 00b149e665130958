"""Copying source tables into Parquet with their declared schemas."""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.schemas import SOURCE_SCHEMAS
from staylens.sources.tables import read_table


def snapshot_tables(spark: SparkSession, frames: Mapping[str, DataFrame], out_dir: str) -> DataFrame:
    """Write each frame to ``out_dir/<table>`` (replacing it); count rows written.

    Counts are read back from the written copies, so they prove what landed.
    Returns one row per table: table_name, row_count.
    """
    counted = []
    for name, df in frames.items():
        path = os.path.join(out_dir, name)
        df.write.mode("overwrite").parquet(path)
        counted.append(
            spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"), F.col("row_count").cast("bigint")
            )
        )
    out = counted[0]
    for c in counted[1:]:
        out = out.unionByName(c)
    return out


def parquet_sources(
    spark: SparkSession, source_dir: str, tables: tuple[str, ...] = tuple(SOURCE_SCHEMAS)
) -> dict[str, DataFrame]:
    """Source tables of a folder, checked against their schemas."""
    return {name: read_table(spark, source_dir, name) for name in tables}
