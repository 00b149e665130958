"""Declared schemas of the programme's source tables.

Tables are always read with these schemas: nothing is inferred, and a missing
or mistyped column fails the read instead of producing rows.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

SOURCE_SCHEMAS: dict[str, str] = {
    "hubs": "id BIGINT, name STRING",
    "cities": "id BIGINT, name STRING, hub_id BIGINT",
    "clusters": "id BIGINT, name STRING, city_id BIGINT",
    "enums": "table_name STRING, column_name STRING, enum_key INT, enum_val STRING",
    "hotels": (
        "id BIGINT, property_code STRING, name STRING, status INT, category INT, "
        "cluster_id BIGINT"
    ),
    "agreements": "id BIGINT, agreement_type INT, default_rooms INT",
    "hotel_agreement_details": (
        "hotel_id BIGINT, agreement_id BIGINT, valid_from DATE, valid_till DATE"
    ),
    "taggings": "id BIGINT, taggable_id BIGINT, tag_name STRING, created_at TIMESTAMP",
    "bookings": (
        "id BIGINT, hotel_id BIGINT, checkin DATE, checkout DATE, "
        "selling_amount DECIMAL(12,2), amount DECIMAL(12,2), discount DECIMAL(12,2), "
        "status INT, source INT, created_at TIMESTAMP, updated_at TIMESTAMP"
    ),
    "subscriptions": (
        "subscription_id BIGINT, hotel_id BIGINT, start_date DATE, end_date DATE, "
        "revenue_percentage DECIMAL(5,2), status STRING, created_at TIMESTAMP"
    ),
    "offers": (
        "hotel_id BIGINT, take_rate_increase DOUBLE, current_revenue STRING, "
        "revenue_delta STRING"
    ),
    "property_sheet": "row_no BIGINT, property_code STRING, note STRING, flag STRING",
}

# Tables that only some analyses read; they are not part of the snapshot.
FURTHER_SCHEMAS: dict[str, str] = {
    "offer_runs": "hotel_id BIGINT, take_rate_increase DOUBLE, computed_at TIMESTAMP",
    "subscription_changes": "subscription_id BIGINT, status STRING, changed_at TIMESTAMP",
}

BOOKING_COLUMNS = (
    "id", "hotel_id", "checkin", "checkout", "selling_amount", "amount", "discount",
    "status", "source", "created_at", "updated_at",
)


def schema_of(table: str) -> StructType:
    """The declared schema of a source table as a ``StructType``."""
    return StructType.fromDDL((SOURCE_SCHEMAS | FURTHER_SCHEMAS)[table])


def all_text_schema(columns: list[str] | tuple[str, ...]) -> StructType:
    """A schema that reads every column as text, for spreadsheet exports."""
    return StructType.fromDDL(", ".join(f"`{c}` STRING" for c in columns))
