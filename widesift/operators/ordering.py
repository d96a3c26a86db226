"""Order-dependent operations that stay parallel on skewed data.

A window partitioned by a group key sends each whole group to one task. These operations either
range-partition each group first or reduce it before the shuffle.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    exists,
    lit,
    max_by,
    spark_partition_id,
    struct,
)
from pyspark.sql.window import WindowSpec

from widesift.sources.workspace import checkpoint

RANGE_ID = "_slice"
_PIECE = "_piece"
_OWN = "_own"


def with_range_id(
    df: DataFrame, by: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Range-partition the rows and add ``RANGE_ID``, non-decreasing along ``order`` in each group.

    Range boundaries are sampled, so a plan that reads the result twice must checkpoint it first.
    Rows that tie on ``by`` and ``order`` share a range, so pre-aggregate them into one row.
    """
    return df.repartitionByRange(*by, *order).withColumn(RANGE_ID, spark_partition_id())


def sum_before(value: Column | str, window: WindowSpec) -> Column:
    """Sum ``value`` over the preceding rows of an ordered window; the first row gets 0."""
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    return coalesce(F.sum(value).over(preceding_window), lit(0))


def running_totals(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    sums: Mapping[str, Column],
) -> DataFrame:
    """For each of ``sums``, add ``<name>_before`` and ``<name>_total`` within the ``by`` group.

    Each range is summed independently and then offset by the totals of the preceding ranges, so a
    window processes either the rows of one range or one row per range.
    """
    ranged_df, offsets_df = _ranges_and_offsets(df, by, order, sums)
    # The window needs this shuffle anyway. Without the hint, the low size estimate of unpivoted
    # cells can make Spark broadcast the rows instead of their offsets.
    return _shift(ranged_df.join(offsets_df.hint("merge"), _PIECE), order, sums)


def running_totals_around(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    sums: Mapping[str, Column],
    *positions: Column,
    keep_others: bool = False,
) -> DataFrame:
    """Compute ``running_totals`` only for the ranges on either side of a group's ``positions``.

    Positions are zero-based along the running total of the first entry in ``sums``. They may refer
    to the ``<name>_total`` columns and must lie within their group. Other ranges are not shuffled
    again. With ``keep_others``, their rows are retained and get their range's starting offsets.
    """
    ranged_df, offsets_df = _ranges_and_offsets(df, by, order, sums)
    offsets_df = checkpoint(offsets_df)
    count_col = next(iter(sums))
    start = col(f"{count_col}_before")
    end = start + col(_OWN)[count_col]
    overlaps_position = exists(
        array(*positions), lambda pos: (start <= ceil(pos)) & (end >= pos)
    )
    [range_ids] = (
        offsets_df.filter(overlaps_position)
        .agg(collect_set(col(_PIECE)[RANGE_ID]))
        .first()
    )
    is_selected = col(_PIECE)[RANGE_ID].isin(range_ids)
    selected_df = _shift(
        ranged_df.filter(is_selected).join(offsets_df.hint("merge"), _PIECE),
        order,
        sums,
    )
    if not keep_others:
        return selected_df
    # A range containing a whole group also contains its positions, so each unselected range has at
    # most two offset rows, few enough to broadcast.
    remaining_df = ranged_df.join(broadcast(offsets_df.filter(~is_selected)), _PIECE)
    return selected_df.unionByName(remaining_df.drop(RANGE_ID, _PIECE, _OWN))


def _ranges_and_offsets(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    sums: Mapping[str, Column],
) -> tuple[DataFrame, DataFrame]:
    """Return the partitioned rows, and offsets, subtotals and group totals per group and range."""
    # Structs compare null fields as equal, so the join on this key is null-safe.
    ranged_df = checkpoint(with_range_id(df, by, order)).withColumn(
        _PIECE, struct(*by, RANGE_ID)
    )
    group_window = Window.partitionBy(*by)
    offsets_df = (
        ranged_df.groupBy(*by, RANGE_ID)
        .agg(*(F.sum(value).alias(name) for name, value in sums.items()))
        .select(
            struct(*by, RANGE_ID).alias(_PIECE),
            struct(*sums).alias(_OWN),
            *(
                sum_before(name, group_window.orderBy(RANGE_ID)).alias(f"{name}_before")
                for name in sums
            ),
            *(F.sum(name).over(group_window).alias(f"{name}_total") for name in sums),
        )
    )
    return ranged_df, offsets_df


def _shift(
    df: DataFrame, order: Sequence[Column | str], sums: Mapping[str, Column]
) -> DataFrame:
    """Add the exclusive prefix sums within each range to that range's offsets."""
    range_window = Window.partitionBy(_PIECE).orderBy(*order)
    prefix_sums = {
        f"{name}_before": col(f"{name}_before") + sum_before(value, range_window)
        for name, value in sums.items()
    }
    return df.withColumns(prefix_sums).drop(RANGE_ID, _PIECE, _OWN)


def top_per_group(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank: str,
) -> DataFrame:
    """Return the top ``limit`` rows per group, numbered from 1 in the column ``rank``.

    Spark pushes this limit into each task before the shuffle, so large groups are reduced first.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn(rank, row_number).filter(col(rank) <= limit)


def keep_last(df: DataFrame, by: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Deduplicate to the row with the greatest ``order`` per group, using map-side aggregation."""
    value_cols = [name for name in df.columns if name not in by]
    last_row = max_by(struct(*value_cols), struct(*order)).alias("_last")
    return df.groupBy(*by).agg(last_row).select(*by, "_last.*").select(*df.columns)
