"""Extract the exact column types declared in a Parquet file's schema."""

import json
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq

from widesift.sources.arrow_values import unwrap_type

_UNITS = {"milliseconds": "ms", "microseconds": "us", "nanoseconds": "ns"}


def stored_types(file: pq.ParquetFile) -> list[str]:
    """Spell the top-level types, such as ``uint8``, ``decimal(12,2)`` or ``array<timestamp(ms)>``.

    Arrow's view of the file supplies only the nesting, because a writer's metadata can change the
    types in it.
    """
    leaves = (file.schema.column(index) for index in range(len(file.schema)))
    return [_format_type(field.type, leaves) for field in file.schema_arrow]


def _format_type(data_type: pa.DataType, leaves: Iterator[pq.ColumnSchema]) -> str:
    base_type = unwrap_type(data_type)
    if pa.types.is_struct(base_type):
        fields = ",".join(
            f"{field.name}:{_format_type(field.type, leaves)}" for field in base_type
        )
        return f"struct<{fields}>"
    if pa.types.is_map(base_type):
        return f"map<{_format_type(base_type.key_type, leaves)},{_format_type(base_type.item_type, leaves)}>"
    if base_type.num_fields:
        return f"array<{_format_type(base_type.value_type, leaves)}>"
    return _format_leaf_type(next(leaves))


def _format_leaf_type(leaf: pq.ColumnSchema) -> str:
    logical_type = json.loads(leaf.logical_type.to_json())
    type_name = logical_type["Type"].lower()
    if type_name == "int":
        return (
            f"{'int' if logical_type['isSigned'] else 'uint'}{logical_type['bitWidth']}"
        )
    if type_name == "decimal":
        return f"decimal({logical_type['precision']},{logical_type['scale']})"
    if type_name in ("time", "timestamp"):
        return f"{type_name}({_UNITS[logical_type['timeUnit']]}{',utc' * logical_type['isAdjustedToUTC']})"
    if type_name != "none":
        return type_name
    binary_types = {
        "BYTE_ARRAY": "binary",
        "FIXED_LEN_BYTE_ARRAY": f"binary({leaf.length})",
    }
    return binary_types.get(leaf.physical_type, leaf.physical_type.lower())
