"""Unpivot wide tables to one row per cell so a single aggregation covers hundreds of columns.

Columns are unpivoted in blocks. Each block is a separate column-pruned scan, so a Parquet table is
still read once in total, while every scan stays narrow enough for columnar batches and whole-stage
code generation. Checkpoint expensive inputs, since each block recomputes its input.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    NumericType,
    StructField,
    StructType,
)

from widesift.functions.arrow_numbers import (
    PACKED_TYPE,
    join_texts,
    to_number_matrix,
    pack_rows,
)
from widesift.functions.columns import (
    FLOATING_TYPES,
    NESTED_TYPES,
    TEXT_TYPES,
    column_types,
    literal,
    quote,
)
from widesift.functions.numbers import (
    array_from_sql,
    cast_to_double_sql,
    finite,
    parse_text,
)
from widesift.sources.tables import create_local_df, union_all

BLOCK_WIDTH = 48
PACKED = "_packed_features"

_NUMBER_TYPES = (NumericType, BooleanType)
_COUNT_KEYS = ["column_name", "is_present", "value"]
_COUNT_SCHEMA = "column_name string, is_present boolean, value double, weight bigint"
# Number of value counts a task buffers before merging them, at about 25 bytes each.
_HELD_VALUES = 3_000_000


@dataclass(frozen=True)
class ParsedTable:
    """Rows with their ``PACKED`` values (NaN where missing) and their ``numeric_value_counts``.

    ``names`` lists the columns in packing order.
    """

    rows: DataFrame
    tally: DataFrame
    names: Sequence[str]


def unpivot(
    df: DataFrame,
    expressions: Mapping[str, str],
    cell_type: str,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return ``keep``, ``column_name`` and ``cell`` for each row and named SQL expression."""
    keep_cols = [quote(name) for name in keep]
    if not expressions:
        null_cell = f"CAST(NULL AS {cell_type}) AS cell"
        return df.selectExpr(*keep_cols, "'' AS column_name", null_cell).filter("false")

    def unpivot_block(names: list[str]) -> DataFrame:
        cells_sql = ", ".join(expressions[name] for name in names)
        names_sql = ", ".join(map(literal, names))
        return df.selectExpr(
            *keep_cols, f"posexplode(array({cells_sql})) AS (_at, cell)"
        ).selectExpr(*keep_cols, f"array({names_sql})[_at] AS column_name", "cell")

    names = list(expressions)
    starts = range(0, len(names), BLOCK_WIDTH)
    return union_all(
        unpivot_block(names[start : start + BLOCK_WIDTH]) for start in starts
    )


def unpivot_raw(
    df: DataFrame, names: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to ``keep``, ``column_name``, ``text`` and ``stored`` without parsing values.

    Floating-point values go in ``stored`` and all others in ``text``, which preserves the full
    precision of 64-bit IDs and timestamps. Both are null for missing values.
    """
    return _unpivot_by_type(df, names, keep, as_double=FLOATING_TYPES)


def unpivot_numeric(
    df: DataFrame, names: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to ``keep``, ``column_name``, ``is_present`` and ``value`` (finite or null)."""
    cells_df = _unpivot_by_type(df, names, keep, as_double=_NUMBER_TYPES)
    return with_parsed(cells_df).select(
        *keep, "column_name", "is_present", finite(F.col("parsed")).alias("value")
    )


def numeric_value_counts(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return each distinct row of ``unpivot_numeric`` with its count as ``weight``.

    Avoids the unpivot: tasks count each batch by column and emit only distinct values.
    """
    if not names:
        return create_local_df(df.sparkSession, [], _COUNT_SCHEMA)
    ordered_names, input_cols = _build_matrix_inputs(df, names)
    counts_df = df.select(*input_cols).mapInArrow(
        partial(_count_partition_values, ordered_names), _COUNT_SCHEMA
    )
    return _merge_value_counts(counts_df)


def parse_table(
    df: DataFrame,
    names: Sequence[str],
    keep: Sequence[str],
    store: Callable[[DataFrame], DataFrame],
) -> ParsedTable:
    """Parse columns and count their values in one scan, for jobs that need both results.

    Tasks emit rows and counts as one DataFrame, which is passed to ``store`` before being split.
    """
    ordered_names, input_cols = _build_matrix_inputs(df, names)
    count_schema = StructType.fromDDL(_COUNT_SCHEMA)
    types = column_types(df)
    aliases = {f"_{i}": name for i, name in enumerate(keep)}
    fields = [StructField(alias, types[name]) for alias, name in aliases.items()]
    packed_field = StructField(PACKED, StructType.fromDDL(PACKED_TYPE))
    schema = StructType([*fields, packed_field, *count_schema])
    input_df = df.select(
        *(F.col(quote(name)).alias(a) for a, name in aliases.items()), *input_cols
    )
    combined_df = store(
        input_df.mapInArrow(
            partial(_parse_partition, ordered_names, len(aliases)), schema
        )
    )
    rows_df = (
        combined_df.filter("weight IS NULL")
        .select(*aliases, PACKED)
        .toDF(*keep, PACKED)
    )
    return ParsedTable(
        rows_df,
        _merge_value_counts(combined_df.filter("weight IS NOT NULL")),
        ordered_names,
    )


def with_parsed(cells_df: DataFrame) -> DataFrame:
    """Add ``is_present`` and ``parsed`` to raw cells or their value counts."""
    return cells_df.select(
        "*",
        expr("text IS NOT NULL OR stored IS NOT NULL").alias("is_present"),
        coalesce("stored", parse_text(F.col("text"))).alias("parsed"),
    )


def value_counts(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Count each column's raw values as ``n``, then parse each distinct string once."""
    cells_df = unpivot_raw(df, names)
    return with_parsed(
        cells_df.groupBy("column_name", "text", "stored").agg(count("*").alias("n"))
    )


def reindex_by_column(
    result: DataFrame, names: Sequence[str], zero: Sequence[str] = ()
) -> DataFrame:
    """Reindex a per-column result to ``names``, filling nulls in the ``zero`` columns with 0."""
    names_df = create_local_df(
        result.sparkSession, [(name,) for name in names], "column_name string"
    )
    return names_df.join(result, "column_name", "left").fillna(0, subset=list(zero))


def _build_matrix_inputs(
    df: DataFrame, names: Sequence[str]
) -> tuple[list[str], list[Column]]:
    """Return the column names, text columns first, and the inputs for ``to_number_matrix``."""
    types = column_types(df)
    double_exprs = {
        n: cast_to_double_sql(n, types[n])
        for n in names
        if isinstance(types[n], _NUMBER_TYPES)
    }
    text_exprs = {
        n: f"CAST({_text_sql(n, types[n])} AS STRING)"
        for n in names
        if n not in double_exprs
    }
    input_cols = (
        [join_texts(array_from_sql(text_exprs.values())).alias("texts")]
        if text_exprs
        else []
    )
    input_cols += (
        [array_from_sql(double_exprs.values()).alias("doubles")] if double_exprs else []
    )
    return [*text_exprs, *double_exprs], input_cols


def _merge_value_counts(counts_df: DataFrame) -> DataFrame:
    grouped = counts_df.groupBy(*_COUNT_KEYS)
    return grouped.agg(F.sum("weight").alias("weight")).filter("weight > 0")


class _ValueCounter:
    """Accumulates value counts across a task's batches, flushing early only to bound memory."""

    def __init__(self, names: Sequence[str]):
        self._names = names
        self._waiting: list[tuple[np.ndarray, np.ndarray]] = []
        self._held: list[pa.Table] = []

    def add(
        self, numbers: np.ndarray, missing_counts: np.ndarray
    ) -> list[pa.RecordBatch]:
        """Buffer a ``to_number_matrix`` result and return any counts flushed on overflow."""
        self._waiting.append((numbers, missing_counts))
        if sum(matrix.size for matrix, _ in self._waiting) >= _HELD_VALUES:
            self._count()
        if sum(map(len, self._held)) > _HELD_VALUES:
            self._merge()
            if len(self._held[0]) > _HELD_VALUES // 2:
                return self._held.pop().to_batches()
        return []

    def finish(self) -> list[pa.RecordBatch]:
        """Flush and return the remaining counts."""
        if self._waiting:
            self._count()
        if len(self._held) > 1:
            self._merge()
        return self._held.pop().to_batches() if self._held else []

    def _count(self) -> None:
        matrices, missing_counts = zip(*self._waiting)
        self._waiting = []
        columns = np.empty((len(self._names), sum(map(len, matrices))))
        np.concatenate([matrix.T for matrix in matrices], axis=1, out=columns)
        self._held.append(
            _count_column_values(self._names, columns, sum(missing_counts))
        )

    def _merge(self) -> None:
        grouped = pa.concat_tables(self._held).group_by(_COUNT_KEYS, use_threads=False)
        totals = grouped.aggregate([("weight", "sum")])
        self._held = [totals.rename_columns([*_COUNT_KEYS, "weight"])]


def _count_partition_values(
    names: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counter = _ValueCounter(names)
    for batch in batches:
        yield from counter.add(*to_number_matrix(batch.columns))
    yield from counter.finish()


def _parse_partition(
    names: Sequence[str], n_kept: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield parsed rows and value counts, padded with nulls to a common schema."""
    counter, row_types = _ValueCounter(names), []
    count_types = [pa.string(), pa.bool_(), pa.float64(), pa.int64()]

    def pad_batch(
        num_rows: int, row_cols: Sequence = (), count_cols: Sequence = ()
    ) -> pa.RecordBatch:
        columns = [
            *(row_cols or (pa.nulls(num_rows, dtype) for dtype in row_types)),
            *(count_cols or (pa.nulls(num_rows, dtype) for dtype in count_types)),
        ]
        field_names = [
            *(f"_{i}" for i in range(n_kept)),
            PACKED,
            *_COUNT_KEYS,
            "weight",
        ]
        return pa.record_batch(columns, field_names)

    for batch in batches:
        numbers, missing_counts = to_number_matrix(batch.columns[n_kept:])
        row_cols = [*batch.columns[:n_kept], pack_rows(numbers)]
        row_types = [col.type for col in row_cols]
        yield pad_batch(len(batch), row_cols)
        yield from (
            pad_batch(len(counts), count_cols=counts.columns)
            for counts in counter.add(numbers, missing_counts)
        )
    yield from (
        pad_batch(len(counts), count_cols=counts.columns) for counts in counter.finish()
    )


def _count_column_values(
    names: Sequence[str], columns: np.ndarray, missing_counts: np.ndarray
) -> pa.Table:
    """Count missing values, present but invalid values, and each distinct number per column."""
    column_counts = []
    for i, cells in enumerate(columns):
        unique_values, counts = np.unique(cells[~np.isnan(cells)], return_counts=True)
        values = np.append([np.nan, np.nan], unique_values)
        weights = np.append(
            [missing_counts[i], len(cells) - counts.sum() - missing_counts[i]], counts
        )
        column_counts.append(
            (np.full(len(values), i), np.arange(len(values)) > 0, values, weights)
        )
    column_indices, is_present, values, weights = map(
        np.concatenate, zip(*column_counts)
    )
    return pa.table(
        {
            "column_name": pa.array(names).take(column_indices),
            "is_present": is_present,
            "value": pa.array(values, from_pandas=True),
            "weight": weights,
        }
    )


def _unpivot_by_type(
    df: DataFrame,
    names: Sequence[str],
    keep: Sequence[str],
    as_double: tuple[type, ...],
) -> DataFrame:
    types = column_types(df)
    double_exprs = {
        n: cast_to_double_sql(n, types[n])
        for n in names
        if isinstance(types[n], as_double)
    }
    text_exprs = {n: _text_sql(n, types[n]) for n in names if n not in double_exprs}
    id_cols = [*map(quote, keep), "column_name"]
    text_df = unpivot(df, text_exprs, "STRING", keep).selectExpr(
        *id_cols, "cell AS text", "CAST(NULL AS DOUBLE) AS stored"
    )
    double_df = unpivot(df, double_exprs, "DOUBLE", keep).selectExpr(
        *id_cols, "CAST(NULL AS STRING) AS text", "cell AS stored"
    )
    return text_df.union(double_df)


def _text_sql(name: str, data_type: DataType) -> str:
    """Build SQL for a string form that distinguishes values and parses only for numeric data."""
    quoted_name = quote(name)
    if isinstance(data_type, TEXT_TYPES):
        return quoted_name
    if isinstance(data_type, NESTED_TYPES):
        return f"IF({quoted_name} IS NULL, NULL, 'nested')"
    if isinstance(data_type, BinaryType):
        return f"concat('0x', hex({quoted_name}))"
    if isinstance(data_type, BooleanType):
        return f"CAST(CAST({quoted_name} AS INT) AS STRING)"
    return f"CAST({quoted_name} AS STRING)"
