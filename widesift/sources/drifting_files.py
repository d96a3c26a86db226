"""Read Parquet files with schema drift into one table with a fixed schema."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce
from pyspark.sql.pandas.types import from_arrow_schema

from widesift.functions.columns import column
from widesift.functions.numbers import finite, parse_text
from widesift.sources.arrow_values import arrow_type_name, unwrap_type
from widesift.sources.parquet_files import (
    CORRUPT_FILE_ERRORS,
    decode_row_group,
    format_error,
)

_BATCH_ROWS = 65_536
_MAX_BIGINT = pa.scalar(2**63 - 1, pa.uint64())


@dataclass(frozen=True)
class ColumnSpec:
    """The columns to read from each file, matched by exact name.

    ``integers`` and ``texts`` must be stored as integers and strings. ``numbers`` are cast from any
    numeric type or parsed from text. Columns that are missing or have another type are null.
    """

    integers: Sequence[str] = ()
    texts: Sequence[str] = ()
    numbers: Sequence[str] = ()


def decode_files(files_df: DataFrame, layout: ColumnSpec) -> DataFrame:
    """Decode ``file_bytes`` into ``file_id``, ``row_index``, the layout's columns and ``error``.

    A file that cannot be fully decoded produces a single error row and no data.
    """
    schema = pa.schema(
        [
            ("file_id", pa.int64()),
            ("row_index", pa.int64()),
            *((name, pa.int64()) for name in layout.integers),
            *((name, pa.string()) for name in layout.texts),
            *((name, pa.float64()) for name in layout.numbers),
            *((_text_column_name(name), pa.string()) for name in layout.numbers),
            ("error", pa.string()),
        ]
    )
    decoded_df = files_df.select("file_id", "file_bytes").mapInArrow(
        partial(_decode_batches, layout=layout, schema=schema),
        from_arrow_schema(schema),
    )
    numeric_cols = (
        finite(
            coalesce(column(name), parse_text(column(_text_column_name(name))))
        ).alias(name)
        for name in layout.numbers
    )
    passthrough_cols = map(column, [*layout.integers, *layout.texts])
    return decoded_df.select(
        "file_id", "row_index", *passthrough_cols, *numeric_cols, "error"
    )


def _text_column_name(name: str) -> str:
    return f"{name}_as_text"


def _decode_batches(
    batches: Iterator[pa.RecordBatch], layout: ColumnSpec, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Decode one file at a time, buffering rows from small files into larger output batches."""
    buffered, n_buffered_rows = [], 0
    for batch in batches:
        for file_id, content in zip(batch["file_id"].to_pylist(), batch["file_bytes"]):
            for decoded_batch in _decode_file(
                file_id, content.as_buffer(), layout, schema
            ):
                buffered.append(decoded_batch)
                n_buffered_rows += decoded_batch.num_rows
                if n_buffered_rows >= _BATCH_ROWS:
                    yield pa.concat_batches(buffered)
                    buffered, n_buffered_rows = [], 0
    if buffered:
        yield pa.concat_batches(buffered)


def _decode_file(
    file_id: int, content: pa.Buffer, layout: ColumnSpec, schema: pa.Schema
) -> list[pa.RecordBatch]:
    decoded_batches, row_offset = [], 0
    try:
        parquet_file = pq.ParquetFile(pa.BufferReader(content))
        for row_group in range(parquet_file.num_row_groups):
            for batch in decode_row_group(parquet_file, row_group, _BATCH_ROWS):
                arrays = {
                    "file_id": pa.repeat(file_id, batch.num_rows),
                    "row_index": pa.array(
                        np.arange(row_offset, row_offset + batch.num_rows)
                    ),
                    **_extract_columns(batch, layout),
                }
                columns = [
                    arrays.get(f.name, pa.nulls(batch.num_rows, f.type)) for f in schema
                ]
                decoded_batches.append(
                    pa.RecordBatch.from_arrays(columns, schema=schema)
                )
                row_offset += batch.num_rows
    except CORRUPT_FILE_ERRORS as error:
        error_row = {"file_id": file_id, "error": format_error(error)}
        return [pa.RecordBatch.from_pylist([error_row], schema)]
    return decoded_batches


def _extract_columns(batch: pa.RecordBatch, layout: ColumnSpec) -> dict[str, pa.Array]:
    arrays = {}
    for name, raw_values in zip(batch.schema.names, batch.columns):
        values = raw_values.cast(unwrap_type(raw_values.type))
        type_name = arrow_type_name(values.type)
        is_integer = pa.types.is_integer(values.type)
        if name in layout.integers and is_integer:
            if pa.types.is_uint64(values.type):
                values = pc.if_else(pc.greater(values, _MAX_BIGINT), None, values)
            arrays.setdefault(name, values.cast(pa.int64()))
        elif name in layout.texts and type_name == "string":
            arrays.setdefault(name, values.cast(pa.string()))
        elif name in layout.numbers and (
            is_integer or pa.types.is_floating(values.type)
        ):
            arrays.setdefault(name, values.cast(pa.float64(), safe=False))
        elif name in layout.numbers and type_name in ("string", "decimal"):
            arrays.setdefault(_text_column_name(name), values.cast(pa.string()))
    return arrays
