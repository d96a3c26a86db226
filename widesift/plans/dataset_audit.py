"""Audit of a data folder: its tables, their schemas and contents, and their sizes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from widesift.functions.sizes import GIB
from widesift.operators.files import explode_columns, explode_previews, with_sizes
from widesift.operators.profile import column_catalogue, loaded_size, logical_sizes
from widesift.sources.folders import list_files, list_tables
from widesift.sources.parquet_files import InspectionDepth, inspect_paths
from widesift.sources.tables import DATA_TABLES, for_each_table, write_tables
from widesift.sources.workspace import checkpoint, resolve_output_folder

QUICK_INSPECTION = InspectionDepth(
    preview_rows=3, preview_later_groups=True, check_first_group=False
)


def audit_folder(
    spark: SparkSession, folder: str, output: str, only: Sequence[str] | None = None
) -> DataFrame:
    """Audit every ``*.parquet`` table in a folder from its footers and first rows.

    Writes ``files`` (with each bad file's error), ``columns``, ``previews`` and ``report``, and
    returns the report: one row per table. A folder without tables produces empty outputs.
    """
    tables = list_tables(spark, folder)
    if only is not None:
        tables = tables.filter(col("table_name").isin(*only))
    tables = checkpoint(tables)
    files = checkpoint(with_sizes(inspect_paths(list_files(tables), QUICK_INSPECTION)))
    totals = files.groupBy("table_name").agg(
        expr("count(*) AS n_files"),
        expr("count_if(status = 'bad_footer') AS n_unreadable"),
        expr("sum(size_mib) AS size_mib"),
        expr("sum(n_rows) AS n_rows"),
        expr("max(n_columns) AS n_columns"),
        expr("sum(n_row_groups) AS n_row_groups"),
        expr("sum(est_gib) AS est_gib"),
    )
    zero_fill_cols = [name for name in totals.columns if name != "n_columns"]
    file_key = ["table_name", "path"]
    return write_tables(
        output,
        files=files.drop("columns", "preview"),
        columns=explode_columns(files, file_key),
        previews=explode_previews(files, file_key),
        report=tables.select("table_name")
        .join(totals, "table_name", "left")
        .fillna(0, zero_fill_cols),
    )["report"]


def audit_dataset(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Audit the files that store the five data tables, without loading them."""
    return audit_folder(
        spark, data_dir, resolve_output_folder(spark, output, "audit"), only=DATA_TABLES
    )


def schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every table's columns with their type, role and feature group."""
    return for_each_table(spark, data_dir, DATA_TABLES, column_catalogue)


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count every table's rows and columns."""

    def compute_shape(table: DataFrame) -> DataFrame:
        return table.selectExpr(
            "count(*) AS n_rows", f"{len(table.columns)} AS n_columns"
        )

    return for_each_table(spark, data_dir, DATA_TABLES, compute_shape)


def column_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each column's in-memory size in bytes, to show which columns dominate a table."""
    table_bytes = F.sum("total_bytes").over(Window.partitionBy("table_name"))
    return (
        for_each_table(spark, data_dir, DATA_TABLES, logical_sizes)
        .withColumn("table_bytes", table_bytes)
        .selectExpr(
            "table_name",
            "column_name",
            "total_bytes",
            "max_bytes",
            "coalesce(try_divide(total_bytes, n_rows), 0) AS bytes_per_row",
            "coalesce(try_divide(total_bytes, table_bytes), 0) AS table_share",
        )
    )


def size_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each table's in-memory size, for sizing a cluster or a cache.

    Sampling can miss a few very long values that dominate a table, so lengths are summed over all
    rows, in one scan that shuffles only the aggregates. ``audit_dataset`` gives a rougher estimate
    from the first rows of each file.
    """
    return (
        for_each_table(spark, data_dir, DATA_TABLES, loaded_size)
        .selectExpr(
            "table_name", "n_rows", "try_divide(total_bytes, n_rows) AS bytes_per_row"
        )
        .selectExpr("*", f"bytes_per_row * n_rows / {GIB} AS est_gib")
    )
