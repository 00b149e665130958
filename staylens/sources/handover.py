"""CSV hand-over files: written with a header, read back with a declared schema.

Missing values are written as ``NA``; fields holding commas, quotes or line
breaks are quoted, with quotes doubled.  Blanks at either end of a text are
kept on write and on read, and records may span lines, so a round trip gives
exactly the rows written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

CSV_OPTIONS = {
    "header": "true",
    "nullValue": "NA",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def write_handover_csv(df: DataFrame, path: str, single_file: bool = True) -> str:
    """Write ``df`` as CSV under ``path``, replacing any earlier file.

    ``single_file`` coalesces to one part file; use it only for results whose
    size is bounded (per-city counts, for example).
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
    return path


def read_handover_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a hand-over CSV with a declared schema (no inference)."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    return spark.read.schema(schema).options(**CSV_OPTIONS).option("mode", "FAILFAST").csv(path)
