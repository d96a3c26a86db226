"""Profile ID columns as keys: uniqueness, skew and overlap between tables.

Every operator pre-aggregates ID counts map-side, so a hot key is shuffled as only one row per
task.
"""

from collections.abc import Mapping, Sequence
from itertools import permutations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, expr, inline, lit, struct

from widesift.functions.columns import column, quote
from widesift.operators.cells import unpivot_raw, unpivot
from widesift.sources.tables import create_local_df, union_all

_COLUMN_KEYS = ["table_name", "column_name"]


def profile_uniqueness(
    tables: Mapping[str, DataFrame], id_cols: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Compute exact distinct counts for each table's ``id_cols`` and flag candidate keys."""
    cells_df = union_all(
        unpivot_raw(df, id_cols[name]).withColumn("table_name", lit(name))
        for name, df in tables.items()
    )
    counts_df = (
        cells_df.groupBy(*_COLUMN_KEYS, "text", "stored")
        .count()
        .withColumn("absent", expr("text IS NULL AND stored IS NULL"))
        .groupBy(*_COLUMN_KEYS)
        .agg(
            expr("sum(count) AS n_rows"),
            expr("sum(IF(absent, count, 0)) AS n_null"),
            expr("count_if(NOT absent) AS n_distinct"),
        )
    )
    names_df = create_local_df(
        cells_df.sparkSession,
        [(name, id_col) for name in tables for id_col in id_cols[name]],
        "table_name string, column_name string",
    )
    return (
        names_df.join(counts_df, _COLUMN_KEYS, "left")
        .fillna(0)
        .selectExpr(
            "*",
            "try_divide(n_distinct, n_rows) AS unique_ratio",
            "n_distinct = n_rows AS is_key",
        )
    )


def unpivot_integer_ids(
    tables: Mapping[str, DataFrame], id_cols: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Unpivot integer ID columns to ``table_name``, ``column_name`` and ``id_value``."""
    return union_all(
        unpivot(
            df, {n: f"CAST({quote(n)} AS BIGINT)" for n in id_cols[name]}, "BIGINT"
        ).select(lit(name).alias("table_name"), "column_name", expr("cell AS id_value"))
        for name, df in tables.items()
    )


def frequency_spectrum(ids_df: DataFrame) -> DataFrame:
    """Count the IDs that occur once, twice and so on, per column of ``unpivot_integer_ids``.

    A column of n rows has fewer than sqrt(2n) distinct frequencies, which bounds the size of the
    window partition used to total its rows.
    """
    spectrum_df = (
        ids_df.groupBy(*_COLUMN_KEYS, "id_value")
        .agg(count("*").alias("rows_per_id"))
        .groupBy(*_COLUMN_KEYS, "rows_per_id")
        .agg(count("id_value").alias("n_ids"), F.sum("rows_per_id").alias("n_rows"))
    )
    return (
        spectrum_df.withColumn(
            "table_rows", F.sum("n_rows").over(Window.partitionBy(*_COLUMN_KEYS))
        )
        .filter("n_ids > 0")
        .selectExpr(
            *_COLUMN_KEYS,
            "rows_per_id",
            "n_ids",
            "100D * rows_per_id * n_ids / table_rows AS row_pct",
        )
    )


def compute_id_overlap(tables: Mapping[str, DataFrame], id_col: str) -> DataFrame:
    """Compute the overlap of an ID column's values for every ordered pair of tables.

    A single shuffle computes each ID's row count in every table, so no joins are needed.
    """
    names = list(tables)
    ids_df = union_all(
        df.select(column(id_col).alias("id_value"), lit(table_idx).alias("source"))
        for table_idx, df in enumerate(tables.values())
    )
    id_counts_df = (
        ids_df.filter("id_value IS NOT NULL")
        .groupBy("id_value")
        .agg(*(expr(f"count_if(source = {i}) AS rows_{i}") for i in range(len(names))))
    )
    comparisons = [
        struct(
            lit(id_col).alias("column_name"),
            lit(names[from_idx]).alias("from_table"),
            lit(names[to_idx]).alias("to_table"),
            expr(f"count_if(rows_{from_idx} > 0)").alias("n_ids"),
            expr(f"count_if(rows_{from_idx} > 0 AND rows_{to_idx} > 0)").alias(
                "n_shared"
            ),
            expr(f"sum(IF(rows_{to_idx} = 0, rows_{from_idx}, 0))").alias("unmatched"),
        )
        for from_idx, to_idx in permutations(range(len(names)), 2)
    ]
    return (
        id_counts_df.agg(array(*comparisons).alias("comparisons"))
        .select(inline("comparisons"))
        .selectExpr(
            "* EXCEPT (unmatched)",
            "try_divide(n_shared, n_ids) AS shared_ratio",
            "coalesce(unmatched, 0) AS n_rows_unmatched",
        )
    )
