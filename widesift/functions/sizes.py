"""Logical size: the in-memory size of a value in bytes, regardless of its on-disk encoding.

Nulls count as 0, fixed-width types as their width, strings and binary as their byte length, and
nested values as the sum of their elements.
"""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    FloatType,
    IntegerType,
    MapType,
    ShortType,
    StringType,
    StructType,
    UserDefinedType,
    VariantType,
    YearMonthIntervalType,
)

from widesift.functions.columns import quote

MIB = 1024**2
GIB = 1024**3

DECIMAL_BYTES = 16

# Byte widths of fixed-width types; unlisted types default to eight bytes.
_TYPE_BYTE_WIDTHS = {
    BooleanType: 1,
    ByteType: 1,
    ShortType: 2,
    IntegerType: 4,
    FloatType: 4,
    DateType: 4,
    YearMonthIntervalType: 4,
    DecimalType: DECIMAL_BYTES,
}


def logical_bytes_sql(expr: str, data_type: DataType) -> str:
    """Build SQL that computes the logical size of ``expr`` as a non-null bigint."""
    if isinstance(data_type, (StringType, BinaryType)):
        return f"coalesce(octet_length({expr}), 0L)"
    if isinstance(data_type, (VariantType, UserDefinedType)):
        return logical_bytes_sql(f"CAST({expr} AS STRING)", StringType())
    if isinstance(data_type, ArrayType):
        item_size = logical_bytes_sql("item", data_type.elementType)
        return (
            f"coalesce(aggregate({expr}, 0L, (total, item) -> total + {item_size}), 0L)"
        )
    if isinstance(data_type, MapType):
        keys_size = logical_bytes_sql(f"map_keys({expr})", ArrayType(data_type.keyType))
        values_size = logical_bytes_sql(
            f"map_values({expr})", ArrayType(data_type.valueType)
        )
        return f"({keys_size} + {values_size})"
    if isinstance(data_type, StructType):
        field_sizes = [
            logical_bytes_sql(f"{expr}.{quote(f.name)}", f.dataType) for f in data_type
        ]
        return f"({' + '.join(['0L', *field_sizes])})"
    return f"IF({expr} IS NULL, 0L, {_TYPE_BYTE_WIDTHS.get(type(data_type), 8)}L)"
