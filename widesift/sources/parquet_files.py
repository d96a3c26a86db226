"""Inspect Parquet files on the executors, reporting corrupt files as rows instead of failing.

Spark's built-in reader requires a common schema, does not expose footers and fails on corrupt
files, so each file is opened with PyArrow inside ``mapInArrow``. Input files are given either as
paths or as binary content in a ``file_bytes`` column.
"""

from collections.abc import Callable, Iterator
from contextlib import suppress
from functools import partial
from itertools import islice
from typing import Any, NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from widesift.sources.arrow_values import arrow_type_name, logical_bytes, preview
from widesift.sources.folders import resolve_filesystem
from widesift.sources.stored_types import stored_types

# Number of leading rows sampled to estimate a file's in-memory size.
SIZE_SAMPLE_ROWS = 1_000

# Exceptions that PyArrow raises for corrupt files.
CORRUPT_FILE_ERRORS = (pa.ArrowException, OSError, ValueError)

_FOOTER_SCHEMA = (
    "status string, error string, n_rows bigint, n_columns int, n_row_groups int,"
    " columns array<struct<column_name: string, type_name: string, stored_type: string>>"
)
_AUDIT_SCHEMA = (
    f"{_FOOTER_SCHEMA}, bytes_per_row double,"
    " preview array<struct<first_id: bigint, n_missing: int, row_json: string>>"
)


class InspectionDepth(NamedTuple):
    """Options controlling how much data is read in addition to the footer."""

    preview_rows: int
    # Fill the preview from later row groups when the first has too few rows.
    preview_later_groups: bool
    # Validate the first row group by decoding all of it, not just the sampled rows.
    check_first_group: bool


def read_footers(files_df: DataFrame) -> DataFrame:
    """Replace ``file_bytes`` with ``status``, ``error``, the footer's counts and ``columns``.

    The status is ``ok`` or ``bad_footer``. Only the footer bytes are sent to the Python workers.
    """
    # A file ends with its footer, the footer's length in four little-endian bytes, and "PAR1".
    big_endian_sql = ", ".join(
        f"substring(file_bytes, {pos}, 1)" for pos in (-5, -6, -7, -8)
    )
    footer_size_sql = (
        f"try_cast(conv(hex(concat({big_endian_sql})), 16, 10) AS BIGINT) + 8"
    )
    footer_bytes = expr(
        f"substring(file_bytes, -CAST(least({footer_size_sql}, length(file_bytes)) AS INT))"
    )
    return _map_files(
        files_df.withColumn("file_bytes", footer_bytes),
        "file_bytes",
        _read_footer_from_bytes,
        _FOOTER_SCHEMA,
    )


def inspect_contents(files_df: DataFrame, depth: InspectionDepth) -> DataFrame:
    """Return the same columns as ``read_footers``, plus ``bytes_per_row`` and ``preview``.

    If the first row group cannot be decoded, the status is ``bad_data``. If only the size estimate
    or preview fails, the status stays ``ok`` and ``error`` holds the reason.
    """
    return _map_files(
        files_df, "file_bytes", partial(_inspect_bytes, depth), _AUDIT_SCHEMA
    )


def inspect_paths(files_df: DataFrame, depth: InspectionDepth) -> DataFrame:
    """Like ``inspect_contents``, but take a ``path`` column and read only the required bytes."""
    with_uri_df = files_df.withColumn("uri", col("path"))
    return _map_files(with_uri_df, "uri", partial(_inspect_path, depth), _AUDIT_SCHEMA)


def format_error(error: Exception) -> str:
    """Format an exception as a single line of escaped ASCII that is safe to store."""
    return ascii(f"{type(error).__name__}: {error}".strip())[1:-1]


def _map_files(
    files_df: DataFrame,
    source_col: str,
    inspect_fn: Callable[[Any], dict],
    metadata_ddl: str,
) -> DataFrame:
    """Replace ``source_col`` with the metadata that ``inspect_fn`` returns for each value."""
    metadata_schema = StructType.fromDDL(metadata_ddl)
    arrow_schema = to_arrow_schema(metadata_schema)
    output_schema = StructType([*files_df.drop(source_col).schema, *metadata_schema])
    output_cols = output_schema.names

    def inspect_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = [inspect_fn(value.as_py()) for value in batch.column(source_col)]
            metadata = pa.RecordBatch.from_pylist(records, arrow_schema)
            passthrough = batch.drop_columns(source_col)
            yield pa.RecordBatch.from_arrays(
                passthrough.columns + metadata.columns, output_cols
            )

    return files_df.mapInArrow(inspect_batches, output_schema)


def _read_footer_from_bytes(content: bytes) -> dict:
    return _open_parquet(pa.BufferReader(content))[1]


def _inspect_bytes(depth: InspectionDepth, content: bytes) -> dict:
    return _inspect(depth, pa.BufferReader(content))


def _inspect_path(depth: InspectionDepth, uri: str) -> dict:
    filesystem, path = resolve_filesystem(uri)
    try:
        with filesystem.open_input_file(path) as source:
            return _inspect(depth, source)
    except (FileNotFoundError, PermissionError) as error:
        return {"status": "bad_footer", "error": format_error(error)}


def _open_parquet(source: pa.NativeFile) -> tuple[pq.ParquetFile | None, dict]:
    try:
        file = pq.ParquetFile(source, buffer_size=1 << 16)
        columns = [
            (field.name, arrow_type_name(field.type), stored_type)
            for field, stored_type in zip(file.schema_arrow, stored_types(file))
        ]
    except CORRUPT_FILE_ERRORS as error:
        return None, {"status": "bad_footer", "error": format_error(error)}
    return file, {
        "status": "ok",
        "n_rows": file.metadata.num_rows,
        "n_columns": len(columns),
        "n_row_groups": file.num_row_groups,
        "columns": columns,
    }


def _inspect(depth: InspectionDepth, source: pa.NativeFile) -> dict:
    file, metadata = _open_parquet(source)
    if file is None or file.num_row_groups == 0:
        return metadata
    try:
        batches = decode_row_group(file, 0, SIZE_SAMPLE_ROWS)
        sample = next(batches, None)
        if depth.check_first_group:
            for _ in batches:
                pass
    except CORRUPT_FILE_ERRORS as error:
        return {**metadata, "status": "bad_data", "error": format_error(error)}

    preview_records = []
    try:
        if sample:
            metadata["bytes_per_row"] = (
                sum(map(logical_bytes, sample.columns)) / sample.num_rows
            )
            preview_records = preview(sample.slice(0, depth.preview_rows))
        if depth.preview_later_groups:
            preview_records += islice(
                _preview_remaining_row_groups(file, depth.preview_rows),
                depth.preview_rows - len(preview_records),
            )
    except Exception as error:
        # Files can contain arbitrary types, so catch broadly: one file must not fail the task.
        metadata["error"] = format_error(error)
    return {**metadata, "preview": preview_records}


def _preview_remaining_row_groups(
    file: pq.ParquetFile, batch_size: int
) -> Iterator[dict]:
    """Yield preview records from the second row group onward, stopping at any decoding error."""
    with suppress(*CORRUPT_FILE_ERRORS):
        for row_group in range(1, file.num_row_groups):
            for batch in decode_row_group(file, row_group, batch_size):
                yield from preview(batch)


def decode_row_group(
    file: pq.ParquetFile, row_group: int, batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Yield a row group as validated batches; raise if its row count differs from the footer's."""
    remaining = file.metadata.row_group(row_group).num_rows
    for batch in file.iter_batches(
        batch_size, row_groups=[row_group], use_threads=False
    ):
        batch.validate(full=True)
        remaining -= batch.num_rows
        yield batch
    if remaining:
        raise ValueError(
            f"Row group {row_group} lacks {remaining} of the rows that the footer counts"
        )
