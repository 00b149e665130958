"""Reading source tables from the operational and analytics databases.

Large tables are read in parallel slices, each fetched by its own task.  Ids are
rarely spread evenly (deleted ranges, imported blocks), so slices are cut by a
histogram that the database counts, not by equal id ranges.  Every table is
checked against its declared schema after loading, so a renamed or retyped
source column fails the read.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType

from staylens.schemas import SOURCE_SCHEMAS, schema_of
from staylens.sources.validate import conform

# Ranges of ids that the database counts to find even slices.
HISTOGRAM_BINS = 4096


def read_jdbc_query(
    spark: SparkSession, url: str, query: str, properties: dict[str, str] | None = None
) -> DataFrame:
    """Read the result of a query run at the source (filters and joins pushed there)."""
    return spark.read.format("jdbc").options(**(properties or {})).option("url", url).option("query", query).load()


def even_slices(
    spark: SparkSession, url: str, source: str, column: str, slices: int, properties: dict[str, str] | None = None
) -> list[str]:
    """Conditions that part ``source`` into slices of about equal row counts.

    ``source`` is a table or a query in brackets, ``column`` a whole-numbered one,
    spelled as the database holds it.
    The database counts the rows in ``HISTOGRAM_BINS`` equal ranges, so the driver
    gets a row for each range at most, however large the table.
    """
    column = f'"{column}"'
    ends = f"SELECT MIN({column}) AS low, MAX({column}) AS high FROM {source} s"
    low, high = read_jdbc_query(spark, url, ends, properties).first()
    if low is None:
        return ["1 = 1"]
    low, width = int(low), (int(high) - int(low)) // HISTOGRAM_BINS + 1
    counted = read_jdbc_query(
        spark, url,
        f"SELECT bin, COUNT(*) AS n FROM (SELECT ({column} - {low}) / {width} AS bin FROM {source} s "
        f"WHERE {column} IS NOT NULL) b GROUP BY bin", properties,
    )
    bins = sorted((int(row[0]), int(row[1])) for row in counted.collect())
    total = sum(n for _, n in bins)
    # a slice ends with the range in which its share of the rows is reached
    ends = {}
    for (number, _), seen in zip(bins, accumulate(n for _, n in bins)):
        ends.setdefault(seen * slices // total, low + (number + 1) * width)
    cuts = [end for share, end in sorted(ends.items()) if 0 < share < slices]
    if not cuts:
        return ["1 = 1"]
    between = [f"{column} >= {a} AND {column} < {b}" for a, b in zip(cuts, cuts[1:])]
    return [f"{column} < {cuts[0]} OR {column} IS NULL", *between, f"{column} >= {cuts[-1]}"]


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    source: str,
    properties: dict[str, str] | None = None,
    column: str | None = None,
    slices: int = 8,
    declared: str | None = None,
) -> DataFrame:
    """Read a table, or a query in brackets, in even slices of a whole-numbered ``column``.

    Without a ``column`` one task reads everything.  ``declared`` names the table
    whose declared schema applies (defaults to ``source``); the result then has
    exactly the declared columns and types.
    """
    parts = even_slices(spark, url, source, column, slices, properties) if column else ["1 = 1"]
    df = spark.read.jdbc(url, f"{source} s" if source.startswith("(") else source, predicates=parts, properties=properties)
    name = declared or source
    return conform(df, schema_of(name), name, widened=True) if name in SOURCE_SCHEMAS else df


def database_sources(
    spark: SparkSession, url: str, properties: dict[str, str] | None = None, slices: int = 8,
    tables: tuple[str, ...] = tuple(SOURCE_SCHEMAS),
) -> dict[str, DataFrame]:
    """Source tables of a database, for a snapshot; each is read in slices of its first whole-numbered column."""
    numbered = {t: next((f.name for f in schema_of(t) if isinstance(f.dataType, LongType)), None) for t in tables}
    return {t: read_jdbc_table(spark, url, t, properties, numbered[t], slices) for t in tables}
