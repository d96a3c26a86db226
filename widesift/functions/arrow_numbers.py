"""Vectorized Arrow version of the parsing rules in ``numbers``, for steps that scan every value."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import array, array_join, transform, when

PACKED_TYPE = "flags binary, numbers binary"

# The finite number formats of ``NUMBER_PATTERN``, in Arrow's regex syntax.
_DECIMAL_PATTERN = (
    r"\A[ \t\n\r\f]*[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?[ \t\n\r\f]*\z"
)
_SEPARATOR = "\x1f"
_NULL_MARKER = "\x1e"
_HELD_BYTES = 64 << 20


def to_numbers(cells: pa.Array) -> np.ndarray:
    """Convert strings or doubles to floats, with NaN for missing, invalid or infinite values.

    Each distinct string is parsed only once.
    """
    if pa.types.is_floating(cells.type):
        values = cells.to_numpy(zero_copy_only=False)
        return np.where(np.isfinite(values), values, np.nan)
    encoded = cells.dictionary_encode(null_encoding="encode")
    dictionary = encoded.dictionary
    null_scalar = pa.scalar(None, cells.type)
    decimals = pc.if_else(
        pc.match_substring_regex(dictionary, _DECIMAL_PATTERN), dictionary, null_scalar
    )
    numbers = to_numbers(pc.ascii_trim(decimals, " \t\n\r\f+").cast(pa.float64()))
    return numbers.take(encoded.indices.to_numpy())


def join_texts(texts: Column) -> Column:
    """Concatenate a string array, as one string transfers to Python much faster than hundreds.

    A string containing the separator or null marker is not numeric, so ``?`` can safely replace it.
    """

    def has_reserved_char(text: Column) -> Column:
        return text.contains(_SEPARATOR) | text.contains(_NULL_MARKER)

    def sanitize_and_join(cells: Column) -> Column:
        masked = transform(
            cells, lambda text: when(has_reserved_char(text), "?").otherwise(text)
        )
        sanitized = when(has_reserved_char(array_join(cells, "")), masked).otherwise(
            cells
        )
        return array_join(sanitized, _SEPARATOR, _NULL_MARKER)

    # Bind the array to a lambda argument so it is evaluated once, however often it is referenced.
    return transform(array(texts), sanitize_and_join)[0]


def to_number_matrix(parts: Sequence[pa.Array]) -> tuple[np.ndarray, np.ndarray]:
    """Parse delimited strings and double arrays with ``to_numbers`` and stack them horizontally.

    Also returns the null count of each column.
    """
    matrices, null_counts = [], []
    for part in parts:
        if isinstance(part, (pa.ListArray, pa.LargeListArray)):
            cells = part.flatten()
            null_mask = cells.is_null()
        else:
            cells = pc.split_pattern(part, _SEPARATOR).flatten()
            null_mask = pc.equal(cells, _NULL_MARKER)
        matrices.append(to_numbers(cells).reshape(len(part), -1))
        null_counts.append(
            null_mask.to_numpy(zero_copy_only=False).reshape(len(part), -1).sum(axis=0)
        )
    return np.hstack(matrices), np.hstack(null_counts)


def pack_rows(matrix: np.ndarray) -> pa.StructArray:
    """Encode each row as a ``PACKED_TYPE``: nonzero and NaN bitmasks, plus the nonzero values."""
    nan_mask = np.isnan(matrix)
    nonzero_mask = (matrix.view(np.int64) != 0) & ~nan_mask
    flags = np.packbits(np.hstack([nonzero_mask, nan_mask]), axis=1)
    values = matrix.take(np.flatnonzero(nonzero_mask))
    field_arrays = [
        _to_binary_array(flags, np.full(len(flags), flags.shape[1])),
        _to_binary_array(
            values, values.itemsize * np.count_nonzero(nonzero_mask, axis=1)
        ),
    ]
    return pa.StructArray.from_arrays(field_arrays, ["flags", "numbers"])


def unpack_rows(
    packed: pa.StructArray, n_columns: int, fill_value: float | np.ndarray = np.nan
) -> np.ndarray:
    """Decode ``pack_rows`` output losslessly; NaN becomes ``fill_value`` (scalar or per column)."""
    flags, values = map(_content, packed.flatten())
    row_flags = np.frombuffer(flags, np.uint8).reshape(len(packed), -1)
    nonzero_mask, nan_mask = np.hsplit(
        np.unpackbits(row_flags, axis=1, count=2 * n_columns).view(bool), 2
    )
    matrix = np.where(nan_mask, fill_value, 0.0)
    matrix.reshape(-1)[np.flatnonzero(nonzero_mask)] = np.frombuffer(values)
    return matrix


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(0, matrix.size + 1, matrix.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def buffer_batches(batches: Iterable) -> Iterator:
    """Buffer batches and flush at a size limit, as a socket full in both directions can stall."""
    buffered, buffered_bytes = [], 0
    for batch in batches:
        buffered.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes > _HELD_BYTES:
            yield from buffered
            buffered, buffered_bytes = [], 0
    yield from buffered


def _content(cells: pa.Array) -> pa.Buffer:
    """Return the values of a binary array as one contiguous buffer."""
    cells = cells.cast(pa.large_binary())
    _, offsets, content = cells.buffers()
    start, end = np.frombuffer(offsets, np.int64)[
        [cells.offset, cells.offset + len(cells)]
    ]
    return content.slice(start, end - start) if end > start else pa.py_buffer(b"")


def _to_binary_array(content: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    offsets = np.append(0, lengths.cumsum()).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(content.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)
