"""Helpers for tasks that process Arrow data whose schema Spark does not know in advance."""

import json
import math
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc

from widesift.functions.sizes import DECIMAL_BYTES

_TYPE_PREDICATES = {
    "boolean": [pa.types.is_boolean],
    "int": [pa.types.is_int32],
    "bigint": [pa.types.is_int64],
    "float": [pa.types.is_float32],
    "double": [pa.types.is_float64],
    "decimal": [pa.types.is_decimal],
    "string": [pa.types.is_string, pa.types.is_large_string, pa.types.is_string_view],
    "binary": [
        pa.types.is_binary,
        pa.types.is_large_binary,
        pa.types.is_binary_view,
        pa.types.is_fixed_size_binary,
    ],
    "date": [pa.types.is_date],
    "timestamp": [pa.types.is_timestamp],
    "array": [pa.types.is_list, pa.types.is_large_list, pa.types.is_fixed_size_list],
    "map": [pa.types.is_map],
    "struct": [pa.types.is_struct],
}


def unwrap_type(data_type: pa.DataType) -> pa.DataType:
    """Unwrap dictionary and extension types, which are writer-specific, to the underlying type."""
    if pa.types.is_dictionary(data_type):
        return unwrap_type(data_type.value_type)
    if isinstance(data_type, pa.BaseExtensionType):
        return unwrap_type(data_type.storage_type)
    return data_type


def arrow_type_name(data_type: pa.DataType) -> str:
    """Return the name of an Arrow type, consistent with ``columns.type_name`` for Spark types."""
    base_type = unwrap_type(data_type)
    matches = (
        name
        for name, checks in _TYPE_PREDICATES.items()
        if any(check(base_type) for check in checks)
    )
    return next(matches, "other")


def logical_bytes(values: pa.Array) -> int:
    """Return the total logical size of an array's values, as defined in ``functions.sizes``."""
    values = values.cast(unwrap_type(values.type))
    type_name = arrow_type_name(values.type)
    n_non_null = len(values) - values.null_count
    if n_non_null == 0:
        return 0
    if type_name in ("string", "binary"):
        return pc.sum(pc.binary_length(values.cast(pa.large_binary()))).as_py()
    if type_name == "map":
        entry_type = pa.struct([values.type.key_field, values.type.item_field])
        return logical_bytes(values.cast(pa.list_(entry_type)))
    if type_name == "array":
        return logical_bytes(values.flatten())
    if type_name == "struct":
        return sum(logical_bytes(child) for child in values.flatten())
    byte_width = (
        DECIMAL_BYTES
        if type_name == "decimal"
        else math.ceil(values.type.bit_width / 8)
    )
    return n_non_null * byte_width


def preview(batch: pa.RecordBatch) -> list[dict]:
    """Render each row as JSON, with its first-column integer id and missing value count."""
    has_id = batch.num_columns > 0 and pa.types.is_integer(
        unwrap_type(batch.schema.types[0])
    )
    return [
        {
            "first_id": row[0] if has_id and (row[0] or 0) < 2**63 else None,
            "n_missing": sum(_is_missing(value) for value in row),
            "row_json": _serialize_json_object(batch.schema.names, row),
        }
        for row in zip(*map(_to_python_values, batch.columns))
    ]


def _serialize_json_object(names: list[str], row: tuple) -> str:
    """Serialize a row to JSON one field at a time to preserve duplicate column names."""
    fields = (
        f"{json.dumps(name)}: {json.dumps(_to_jsonable(value))}"
        for name, value in zip(names, row)
    )
    return "{" + ", ".join(fields) + "}"


def _to_python_values(values: pa.Array) -> list:
    try:
        return values.to_pylist()
    except (OverflowError, ValueError, KeyError):
        # Python cannot represent dates after year 9999 or resolve every time zone name. Arrow
        # can format any timestamp in UTC without a time zone lookup.
        return [
            (
                values.slice(i, 1).to_string(skip_new_lines=True)[1:-1]
                if scalar.is_valid
                else None
            )
            for i, scalar in enumerate(values)
        ]


def _is_missing(value: Any) -> bool:
    return value is None or (isinstance(value, float) and math.isnan(value))


def _to_jsonable(value: Any) -> Any:
    if isinstance(value, dict):
        return {name: _to_jsonable(item) for name, item in value.items()}
    if isinstance(value, (list, tuple)):
        return [_to_jsonable(item) for item in value]
    if isinstance(value, bytes):
        return value.hex()
    if isinstance(value, float):
        return value if math.isfinite(value) else json.dumps(value)
    return value if value is None or isinstance(value, (int, str)) else str(value)
