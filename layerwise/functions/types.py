"""Column kinds used by the cleaning steps: numeric columns get medians, text gets 'unknown'."""

from __future__ import annotations

from pyspark.sql.types import (
    ByteType, CharType, DataType, DecimalType, DoubleType, FloatType, IntegerType, LongType,
    ShortType, StringType, StructType, VarcharType,
)

NUMERIC_TYPES = (ByteType, ShortType, IntegerType, LongType, FloatType, DoubleType, DecimalType)
TEXT_TYPES = (StringType, VarcharType, CharType)


def column_kind(data_type: DataType) -> str:
    """'numeric' for integer, decimal and floating types, 'text' for strings, else 'other'."""
    if isinstance(data_type, NUMERIC_TYPES):
        return "numeric"
    if isinstance(data_type, TEXT_TYPES):
        return "text"
    return "other"


def columns_of_kind(schema: StructType, kind: str, exclude: tuple[str, ...] = ()) -> list[str]:
    """Names of the top-level fields of one kind, in schema order."""
    return [f.name for f in schema.fields if f.name not in exclude and column_kind(f.dataType) == kind]
