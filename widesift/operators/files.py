"""Transformations on file metadata: versions, feeds, column catalogues and previews.

An *upload* has ``file_id``, ``folder``, ``file_name``, ``modified_at`` and ``file_bytes``. These
transformations use the compact metadata that ``sources.parquet_files`` extracts, so file contents
are never shuffled.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from widesift.functions.sizes import GIB, MIB
from widesift.operators.ordering import keep_last
from widesift.sources.tables import SUFFIX

PATH_COLUMNS = ["folder", "file_name"]
IS_PARQUET = f"endswith(file_name, '{SUFFIX}')"


def describe_uploads(uploads_df: DataFrame) -> DataFrame:
    """Add ``feed`` (the first segment of the folder path) and ``size_bytes`` to each upload."""
    return uploads_df.selectExpr(
        "*",
        "substring_index(folder, '/', 1) AS feed",
        "CAST(length(file_bytes) AS BIGINT) AS size_bytes",
    )


def parquet_uploads(uploads_df: DataFrame) -> DataFrame:
    """Filter to uploads named ``*.parquet`` (case-sensitive) and add their feed and size."""
    return describe_uploads(uploads_df.filter(IS_PARQUET))


def get_latest_versions(uploads_df: DataFrame) -> DataFrame:
    """Return the latest upload per path by ``modified_at``, breaking ties by latest arrival."""
    return keep_last(uploads_df, PATH_COLUMNS, ["modified_at", "file_id"])


def folder_inventory(files_df: DataFrame) -> DataFrame:
    """Return the count and size of Parquet files, and the count of other files, per folder."""
    parquet_mib = f"IF({IS_PARQUET}, size_bytes / {MIB}, NULL)"
    return files_df.groupBy("folder").agg(
        expr(f"count_if({IS_PARQUET}) AS n_files"),
        expr(f"coalesce(sum({parquet_mib}), 0) AS size_mib"),
        expr(f"max({parquet_mib}) AS largest_mib"),
        expr(f"count_if(NOT {IS_PARQUET}) AS n_other"),
    )


def aggregate_footers(footers_df: DataFrame, by: list[str]) -> DataFrame:
    """Aggregate footer metadata per group; unreadable files add only to file counts and size."""
    return footers_df.groupBy(*by).agg(
        expr("count(*) AS n_files"),
        expr("sum(size_bytes) AS size_bytes"),
        expr("count_if(status = 'bad_footer') AS n_unreadable"),
        expr("count_if(n_rows = 0) AS n_empty"),
        expr("coalesce(sum(n_rows), 0) AS n_rows"),
        expr("coalesce(sum(n_row_groups), 0) AS n_row_groups"),
        expr("max(n_rows) AS max_file_rows"),
        expr("min(n_columns) AS min_columns"),
        expr("max(n_columns) AS max_columns"),
    )


def with_sizes(inspected_df: DataFrame) -> DataFrame:
    """Add each file's on-disk size (``size_mib``) and estimated in-memory size (``est_gib``)."""
    return inspected_df.selectExpr(
        "*",
        f"size_bytes / {MIB} AS size_mib",
        f"bytes_per_row * n_rows / {GIB} AS est_gib",
    )


def explode_columns(footers_df: DataFrame, keep: list[str]) -> DataFrame:
    """Return one row per top-level column of each readable file, with 1-based positions."""
    return footers_df.selectExpr(
        *keep, "posexplode(columns) AS (at, field)"
    ).selectExpr(*keep, "at + 1 AS column_position", "field.*")


def explode_previews(inspected_df: DataFrame, keep: list[str]) -> DataFrame:
    """Explode each file's preview into rows with a 0-based ``row_index``."""
    return inspected_df.selectExpr(
        *keep, "posexplode(preview) AS (row_index, shown)"
    ).select(*keep, "row_index", "shown.*")


def file_layouts(footers_df: DataFrame) -> DataFrame:
    """Group each feed's readable files by exact schema: column names and stored types, in order."""
    schemas_df = footers_df.filter("status = 'ok'").selectExpr(
        "*",
        "columns.column_name AS column_names",
        "columns.stored_type AS stored_types",
    )
    return (
        schemas_df.groupBy("feed", "column_names", "stored_types")
        .agg(
            expr("min(file_id) AS first_file_id"),
            expr("count(*) AS n_files"),
            expr("sum(n_rows) AS n_rows"),
        )
        .select(
            "feed", "first_file_id", "column_names", "stored_types", "n_files", "n_rows"
        )
    )


def column_drift(footers_df: DataFrame) -> DataFrame:
    """Report schema drift per feed: how many files contain each column and type, and when."""
    readable_df = footers_df.filter("status = 'ok'")
    # Append a null sentinel column to every file to count the feed's files in the same pass.
    column_stats_df = (
        readable_df.selectExpr(
            "feed",
            "modified_at",
            "explode(array_append(array_distinct("
            "transform(columns, c -> struct(c.column_name, c.type_name))), NULL)) AS field",
        )
        .groupBy("feed", "field.column_name", "field.type_name")
        .agg(
            count("*").alias("n_files"),
            F.min("modified_at").alias("first_seen"),
            F.max("modified_at").alias("last_seen"),
        )
    )
    n_feed_files = F.max("n_files").over(Window.partitionBy("feed"))
    n_types = count("*").over(Window.partitionBy("feed", "column_name"))
    return column_stats_df.select(
        "feed",
        "column_name",
        "type_name",
        "n_files",
        (col("n_files") / n_feed_files).alias("file_share"),
        "first_seen",
        "last_seen",
        (n_types > 1).alias("type_conflict"),
    ).filter("column_name IS NOT NULL")
