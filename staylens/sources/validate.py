"""Checking a loaded table against its declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, IntegerType, LongType, StructType


class SchemaMismatch(ValueError):
    """A source table lacks a declared column or holds it with another type."""


def _compatible(actual: DataType, declared: DataType, widened: bool) -> bool:
    if actual == declared:
        return True
    if not widened:
        return False
    # Databases often widen integers and decimals; accept a lossless widening
    # only (the value is cast back to the declared type).
    if isinstance(declared, LongType) and isinstance(actual, (IntegerType, DecimalType)):
        return not isinstance(actual, DecimalType) or actual.scale == 0
    if isinstance(declared, IntegerType) and isinstance(actual, DecimalType):
        return actual.scale == 0 and actual.precision <= 10
    if isinstance(declared, DecimalType) and isinstance(actual, DecimalType):
        return actual.scale == declared.scale and actual.precision <= declared.precision
    return False


def conform(df: DataFrame, declared: StructType, table: str, widened: bool = False) -> DataFrame:
    """The declared columns of ``df`` in declared order.

    Raises :class:`SchemaMismatch` when a column is missing or has another type.
    ``widened`` also takes types that databases widen without loss, and casts
    them back.
    """
    actual = {f.name.lower(): f for f in df.schema.fields}
    cols = []
    for field in declared.fields:
        found = actual.get(field.name.lower())
        if found is None:
            raise SchemaMismatch(f"{table}: column {field.name} is missing")
        if not _compatible(found.dataType, field.dataType, widened):
            raise SchemaMismatch(
                f"{table}: column {field.name} is {found.dataType.simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
        cols.append(F.col(f"`{found.name}`").cast(field.dataType).alias(field.name))
    return df.select(*cols)
