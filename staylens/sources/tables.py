"""Reading the source tables from a folder of Parquet files.

Each table is one Parquet file or folder named after the table.  Reads check the
declared schema, so a missing column or one with another type fails the query.
"""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from staylens.schemas import FURTHER_SCHEMAS, SOURCE_SCHEMAS, schema_of
from staylens.sources.files import path_exists
from staylens.sources.sheet import read_sheet_export
from staylens.sources.validate import conform


def table_path(spark: SparkSession, source_dir: str, table: str) -> str:
    """Path of a table inside a source folder.

    ``<dir>/<table>.parquet``, or ``<dir>/<table>`` when only that exists.
    Checked on whatever file system holds the folder.
    """
    path = os.path.join(source_dir, f"{table}.parquet")
    plain = os.path.join(source_dir, table)
    if not path_exists(spark, path) and path_exists(spark, plain):
        return plain
    return path


def read_table(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Read one source table, which must have its declared columns and types.

    The files' own schema is compared with the declared one: reading with a
    declared schema alone would fill a missing column with NULLs.  The property
    sheet may also be the spreadsheet's own export, ``property_sheet.csv``.
    """
    export = os.path.join(source_dir, f"{table}.csv")
    if table == "property_sheet" and path_exists(spark, export):
        return read_sheet_export(spark, export)
    return conform(spark.read.parquet(table_path(spark, source_dir, table)), schema_of(table), table)


class SourceTables:
    """Lazily read source tables of one folder.

    Attribute access (``tables.bookings``) reads the table on first use; the
    DataFrames are plans, not data, so holding them costs nothing.
    """

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SOURCE_SCHEMAS or name in FURTHER_SCHEMAS:
            df = read_table(self.spark, self.source_dir, name)
            setattr(self, name, df)
            return df
        raise AttributeError(name)

    @cached_property
    def names(self) -> tuple[str, ...]:
        return tuple(SOURCE_SCHEMAS)


class FrameTables:
    """Source tables given directly as DataFrames (tests, notebooks, JDBC)."""

    def __init__(self, spark: SparkSession, **frames: DataFrame):
        self.spark = spark
        self.source_dir = None
        for name, df in frames.items():
            setattr(self, name, df)


def register_views(spark: SparkSession, source_dir: str, names: tuple[str, ...] | None = None) -> list[str]:
    """Register source tables as temporary views named after the tables.

    Each view reads with the declared schema, so SQL over it prunes columns
    and pushes filters into the Parquet scans like the DataFrame plans do.
    """
    registered = []
    for name in names or tuple(SOURCE_SCHEMAS):
        if path_exists(spark, table_path(spark, source_dir, name)):
            read_table(spark, source_dir, name).createOrReplaceTempView(name)
            registered.append(name)
    return registered


def parameterized_query(
    spark: SparkSession, source_dir: str, sql: str, args: dict[str, object] | None = None
) -> DataFrame:
    """Run SQL over the source tables with named ``:parameters`` bound.

    Dates, ids and lists are bound as typed literals by Spark, never pasted
    into the text, so values need no quoting and cannot change the query.
    """
    register_views(spark, source_dir)
    return spark.sql(sql, args=args or {})
