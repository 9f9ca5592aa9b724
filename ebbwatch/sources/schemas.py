"""Input table schemas and schema validation."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DateType,
    IntegralType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

_ID_TYPES = (IntegralType, StringType)
_DATE_TYPES = (StringType, DateType, TimestampType, TimestampNTZType)
_TEXT_TYPES = (StringType,)

# Required columns and their allowed types. Other columns are ignored.
LINE_COLUMNS = {
    "client_id": _ID_TYPES,
    "date_order": _DATE_TYPES,
    "date_invoice": _DATE_TYPES,
    "sales_net": (NumericType,),
    "order_channel": _TEXT_TYPES,
    "branch_id": _ID_TYPES,
    "product_id": _ID_TYPES,
}
RELATION_COLUMNS = {"client_id": _ID_TYPES, "quali_relation": _TEXT_TYPES}
TEXT_COLUMNS = {"line_no": (IntegralType,), "raw_line": _TEXT_TYPES}

DATE_COLUMNS = ("date_order", "date_invoice")

# Streaming file sources require an explicit schema.
LINE_SCHEMA = (
    "client_id bigint, date_order string, date_invoice string, sales_net decimal(12,2),"
    " order_channel string, branch_id bigint, product_id bigint"
)
FEED_SCHEMA = f"feed_id bigint, booked_at timestamp, {LINE_SCHEMA}"


class SchemaError(ValueError):
    """Raised when a required input column is missing or has an unsupported type."""


def require_columns(
    df: DataFrame, required_columns: Mapping[str, tuple[type, ...]], table_name: str
) -> DataFrame:
    """Return ``df`` unchanged, or raise a ``SchemaError`` listing all missing or mistyped columns."""
    actual_types = {field.name: field.dataType for field in df.schema}
    errors = [
        (
            f"{name} has type {actual_types[name].simpleString()}"
            if name in actual_types
            else f"{name} is missing"
        )
        for name, allowed_types in required_columns.items()
        if not isinstance(actual_types.get(name), allowed_types)
    ]
    if errors:
        raise SchemaError(f"{table_name}: {'; '.join(errors)}")
    return df
