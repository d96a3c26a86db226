"""Pearson correlation between columns, using pairwise-complete observations.

MLlib's ``Correlation`` cannot skip missing values, and one ``corr`` aggregate per pair does not
compile for hundreds of columns. Here each task reduces its rows to centred sums per pair with a few
matrix products, and Spark merges those by pair. The table is read once and never shuffled.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, try_divide
from pyspark.sql.types import LongType
from pyspark.sql.window import WindowSpec

from widesift.functions.columns import column, column_types, quote
from widesift.functions.numbers import array_from_sql, finite, parse_columns_to_array
from widesift.operators.cells import reindex_by_column, unpivot_numeric
from widesift.operators.ordering import top_per_group
from widesift.sources.tables import coalesce_scan, create_local_df

STRONG_CORRELATION_THRESHOLD = 0.7

# Sums that lose more than four digits to cancellation are recomputed.
_CANCELLATION_THRESHOLD = 1e-4

_SUMS_SCHEMA = (
    "position_a int, position_b int, n bigint, anchor_a double, anchor_b double, offset_a double,"
    " offset_b double, scatter_a double, scatter_b double, product double"
)


def pairwise_correlation(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Correlate every pair of columns in ``names``, parsing text and treating infinities as missing.

    Returns ``col_a`` and ``col_b`` in the order of ``names``, their 0-based positions, ``n_pairs``
    and ``corr``, which is null if either column is constant on the pair's rows or so large that its
    square overflows. Integers retain full 64-bit precision.
    """
    types = column_types(df)
    long_positions = {
        name: i for i, name in enumerate(names) if isinstance(types[name], LongType)
    }
    # A double cannot hold the low 11 bits of a very large integer, so pass them separately.
    low_bits = {
        name: f"IF({quote(name)} BETWEEN {-(2**53)} AND {2**53}, 0, {quote(name)} & 2047)"
        for name in long_positions
    }
    split_cols = {name: column(name) - expr(bits) for name, bits in low_bits.items()}
    split_cols["_low_bits"] = array_from_sql(low_bits.values()).cast("array<double>")
    numeric_df = df.withColumns(split_cols).select(
        parse_columns_to_array(df, names).alias("numbers"), "_low_bits"
    )
    summarise = partial(_sum_partition, list(long_positions.values()))
    sums_df = coalesce_scan(numeric_df).mapInArrow(summarise, _SUMS_SCHEMA)
    pair_keys = ["position_a", "position_b"]
    merged_df = (
        _with_pooled_mean_deltas(sums_df, Window.partitionBy(*pair_keys))
        .groupBy(*pair_keys)
        .agg(
            expr("sum(n) AS n"),
            expr("sqrt(sum(scatter_a + n * gap_a * gap_a)) AS norm_a"),
            expr("sqrt(sum(scatter_b + n * gap_b * gap_b)) AS norm_b"),
            expr("sum(product + n * gap_a * gap_b) AS product"),
        )
        .withColumn(
            "ratio", finite(try_divide("product", finite(expr("norm_a * norm_b"))))
        )
    )
    return (
        _column_pairs(df, names)
        .join(merged_df, pair_keys, "left")
        .selectExpr(
            *pair_keys,
            "col_a",
            "col_b",
            "coalesce(n, 0) AS n_pairs",
            "IF(abs(ratio) > 1, signum(ratio), ratio) AS corr",
        )
    )


def filter_strong_pairs(
    pairs_df: DataFrame, threshold: float = STRONG_CORRELATION_THRESHOLD
) -> DataFrame:
    """Return the pairs whose absolute correlation is strictly greater than the threshold.

    Flags and small counts can correlate at exactly the threshold; rounding prevents summation
    order from pushing such a pair over it.
    """
    return pairs_df.filter(F.round(F.abs("corr"), 12) > threshold)


def top_pairs(
    pairs_df: DataFrame, limit: int = 10, by_strength: bool = False
) -> DataFrame:
    """Rank the top pairs in column order, or by absolute correlation if ``by_strength`` is set."""
    sort_cols = [F.abs("corr").desc()] if by_strength else []
    top_df = top_per_group(
        pairs_df, [], [*sort_cols, "position_a", "position_b"], limit, rank="pair_rank"
    )
    return top_df.select("pair_rank", "col_a", "col_b", "corr")


def connected_components(edges_df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Group columns into connected components, each represented by its first column in ``names``.

    The graph has one node per column, so its size depends on the schema rather than the row count.
    """
    neighbours = {name: set() for name in names}
    for source, targets in (
        edges_df.groupBy("col_a").agg(collect_list("col_b")).collect()
    ):
        neighbours[source].update(targets)
        for target in targets:
            neighbours[target].add(source)

    rows = {}
    for root in names:
        if root in rows:
            continue
        component, frontier = set(), {root}
        while frontier:
            component |= frontier
            frontier = {
                neighbour for name in frontier for neighbour in neighbours[name]
            } - component
        rows.update(
            {
                name: (name, root, len(component), len(neighbours[name]))
                for name in component
            }
        )
    return create_local_df(
        edges_df.sparkSession,
        [rows[name] for name in names],
        "feature string, group_leader string, group_size int, n_links int",
    )


def label_correlation(labelled_df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Correlate each column with ``label``; one pair per column needs only built-in aggregates."""
    corr_df = (
        unpivot_numeric(labelled_df, names, keep=["label"])
        .groupBy("column_name")
        .agg(
            expr("regr_count(label, value) AS n_pairs"),
            expr("min(value) < max(value) AS varies"),
            expr("regr_sxy(label, value) AS product"),
            expr(
                "sqrt(regr_sxx(label, value)) * sqrt(regr_syy(label, value)) AS norms"
            ),
            expr("sum(IF(value IS NULL, 0, label)) AS n_positive"),
        )
        .selectExpr(
            "column_name",
            "n_pairs",
            "IF(varies AND n_positive BETWEEN 1 AND n_pairs - 1 AND norms < double('inf'),"
            " nanvl(try_divide(product, norms), NULL), NULL) AS corr",
        )
    )
    return reindex_by_column(corr_df, names, zero=["n_pairs"])


def _column_pairs(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """List all upper-triangle column pairs, so pairs with no observations are included."""
    return (
        create_local_df(df.sparkSession, [(list(names),)], "names array<string>")
        .selectExpr("names", "posexplode(names) AS (position_a, col_a)")
        .selectExpr("position_a", "col_a", "posexplode(names) AS (position_b, col_b)")
        .filter("position_a < position_b")
    )


def _with_pooled_mean_deltas(sums_df: DataFrame, pair_window: WindowSpec) -> DataFrame:
    """Add the difference between each task's mean and the pooled mean, for both sides of a pair."""
    n = col("n")
    for side in "ab":
        anchor = col(f"anchor_{side}")
        delta_col = f"gap_{side}"
        mean = anchor - F.min(anchor).over(pair_window) + col(f"offset_{side}")
        pooled_mean = F.sum(n * col(delta_col)).over(pair_window) / F.sum(n).over(
            pair_window
        )
        sums_df = sums_df.withColumn(delta_col, mean).withColumn(
            delta_col, col(delta_col) - pooled_mean
        )
    return sums_df


class _PairSums(NamedTuple):
    """Square matrices whose entry [i, j] describes column i on rows where i and j are both present.

    Each mean is stored as ``anchor + offset``, where the anchor is an observed value. This preserves
    precision for IDs and epoch times, and makes ``scatter`` exactly zero for a constant column.
    """

    n: np.ndarray
    anchor: np.ndarray
    offset: np.ndarray
    scatter: np.ndarray
    product: np.ndarray


def _sum_partition(
    longs: list[int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    total = None
    with np.errstate(over="ignore", invalid="ignore"):
        for batch in batches:
            if batch.num_rows:
                values, low_bits = map(_as_matrix, batch.columns)
                remainders = np.zeros(values.shape)
                remainders[:, longs] = low_bits
                sums = _sum_batch(values, remainders)
                total = sums if total is None else _merge(total, sums)
    if total is None:
        return
    a, b = np.nonzero(np.triu(total.n, k=1))
    columns = {"position_a": a.astype(np.int32), "position_b": b.astype(np.int32)}
    columns["n"] = total.n[a, b].astype(np.int64)
    for name in ("anchor", "offset", "scatter"):
        matrix = getattr(total, name)
        columns[f"{name}_a"], columns[f"{name}_b"] = matrix[a, b], matrix[b, a]
    yield pa.RecordBatch.from_pydict({**columns, "product": total.product[a, b]})


def _as_matrix(lists: pa.ListArray) -> np.ndarray:
    flat = lists.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(lists), len(flat) // len(lists))


def _sum_batch(values: np.ndarray, remainders: np.ndarray) -> _PairSums:
    """Compute pairwise sums of ``values + remainders``, subtracting the anchor before adding them."""
    present = np.isfinite(values)
    sorted_values = np.sort(np.where(present, values, np.inf), axis=0)
    medians = sorted_values[present.sum(axis=0) // 2, np.arange(values.shape[1])]
    medians[~np.isfinite(medians)] = 0.0

    mask = present.astype(np.float64)
    centred = np.where(present, values - medians + remainders, 0.0)
    n = mask.T @ mask
    totals = centred.T @ mask
    sum_squares = np.square(centred).T @ mask
    offset = totals / np.maximum(n, 1)
    sums = _PairSums(
        n=n,
        anchor=np.repeat(medians[:, None], len(medians), axis=1),
        offset=offset,
        scatter=sum_squares - totals * offset,
        product=centred.T @ centred - totals * offset.T,
    )

    # A pair's complete rows can lie far from a column's median; re-centre those pairs individually.
    imprecise = sums.scatter < _CANCELLATION_THRESHOLD * sum_squares
    for j in np.flatnonzero(imprecise.any(axis=0)):
        i = np.flatnonzero(imprecise[:, j])
        submatrix_idx = np.ix_(present[:, j], i)
        both_present = present[submatrix_idx]
        deviations = []
        for pair_idx, value_idx in (
            ((i, j), submatrix_idx),
            ((j, i), np.ix_(present[:, j], [j])),
        ):
            sums.anchor[pair_idx] = np.where(
                both_present, values[value_idx], np.inf
            ).min(axis=0)
            shifted = np.where(
                both_present,
                values[value_idx] - sums.anchor[pair_idx] + remainders[value_idx],
                0.0,
            )
            sums.offset[pair_idx] = shifted.sum(axis=0) / n[pair_idx]
            deviations.append(
                np.where(both_present, shifted - sums.offset[pair_idx], 0.0)
            )
            sums.scatter[pair_idx] = np.square(deviations[-1]).sum(axis=0)
        sums.product[i, j] = sums.product[j, i] = (deviations[0] * deviations[1]).sum(
            axis=0
        )
    return sums


def _merge(left: _PairSums, right: _PairSums) -> _PairSums:
    """Merge two partial aggregates using the pairwise update of Chan, Golub and LeVeque (1979)."""
    n = left.n + right.n
    right_weight = right.n / np.maximum(n, 1)
    anchor = np.where(left.n > 0, left.anchor, right.anchor)
    delta = right.anchor - anchor + (right.offset - left.offset)
    weighted_delta = delta * left.n * right_weight
    return _PairSums(
        n=n,
        anchor=anchor,
        offset=left.offset + delta * right_weight,
        scatter=left.scatter + right.scatter + weighted_delta * delta,
        product=left.product + right.product + weighted_delta * delta.T,
    )
