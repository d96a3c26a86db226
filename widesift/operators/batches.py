"""Split a table's history into consecutive batches for incremental backfills."""

from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, lit

from widesift.functions.columns import column


def build_range_filters(
    df: DataFrame, col_name: str, n_batches: int
) -> dict[str, Column]:
    """Build equal-width range filters on an integer or date column, keyed by batch name.

    Null values get a separate, final batch. Each filter is a simple range predicate, so scans can
    skip the row groups of other batches. Batch names are stable as long as the table is unchanged,
    so an interrupted backfill can be rerun.
    """
    range_col = column(col_name)

    def to_literal(value: int | date) -> Column:
        # Cast from a string because a date before the year 1000 cannot be passed as a literal.
        return lit(str(value)).cast(df.schema[col_name].dataType)

    min_value, max_value, n_null = df.agg(
        F.min(range_col), F.max(range_col), count_if(range_col.isNull())
    ).first()
    filters = {}
    if min_value is not None:
        bounds = [
            min_value + (max_value - min_value) * k // n_batches
            for k in range(n_batches)
        ]
        for start, end in pairwise(bounds):
            filters[f"{col_name}={start}_until_{end}"] = (
                range_col >= to_literal(start)
            ) & (range_col < to_literal(end))
        filters[f"{col_name}={bounds[-1]}_through_{max_value}"] = range_col.between(
            to_literal(bounds[-1]), to_literal(max_value)
        )
    if n_null:
        filters[f"{col_name}=null"] = range_col.isNull()
    return filters
