"""Jobs for a versioned landing zone, stored as a table with one row and one blob per upload."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from widesift.operators.batches import build_range_filters
from widesift.operators.files import (
    PATH_COLUMNS,
    column_drift,
    explode_columns,
    get_latest_versions,
    describe_uploads,
    file_layouts,
    folder_inventory,
    aggregate_footers,
    parquet_uploads,
    explode_previews,
    with_sizes,
)
from widesift.operators.key_filter import BloomFilter, bloom_anti_join
from widesift.operators.merged_table import VersionedTable, hash_partition
from widesift.sources.drifting_files import ColumnSpec, decode_files
from widesift.sources.parquet_files import (
    InspectionDepth,
    inspect_contents,
    read_footers,
)
from widesift.sources.storage import HadoopPath, join
from widesift.sources.tables import (
    UPLOADS,
    read_table,
    spread,
    write_table,
    write_tables,
)
from widesift.sources.workspace import checkpoint, resolve_output_folder

IMPRESSIONS_SPEC = ColumnSpec(
    integers=("id1", "id2", "id3"), texts=("y",), numbers=("f1", "f13")
)

CATALOGUE_SCHEMA = (
    "folder string, file_name string, file_id bigint, modified_at timestamp_ntz,"
    " size_bytes bigint, is_readable boolean, n_rows bigint, n_columns int, n_row_groups int"
)


def file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count and size of current Parquet files per folder, without opening them."""
    uploads_df = describe_uploads(read_table(spark, data_dir, UPLOADS))
    return folder_inventory(get_latest_versions(uploads_df.drop("file_bytes")))


def footer_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the footers of the current files into row, row group and column counts per feed."""
    return aggregate_footers(
        get_latest_versions(_read_upload_footers(spark, data_dir)), ["feed"]
    ).drop("size_bytes")


def file_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns of every upload that has a readable footer."""
    return explode_columns(_read_upload_footers(spark, data_dir), ["file_id"]).drop(
        "stored_type"
    )


def exact_file_layouts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Group each feed's files by exact schema to expose changes in type width, precision or unit.

    Writes each file's ``columns``, ``errors`` for unreadable files, and the returned ``layouts``.
    """
    footers_df = checkpoint(_read_upload_footers(spark, data_dir))
    return write_tables(
        resolve_output_folder(spark, output, "layouts"),
        layouts=file_layouts(footers_df),
        columns=explode_columns(footers_df, ["file_id"]),
        errors=footers_df.filter("error IS NOT NULL").select(
            "file_id", *PATH_COLUMNS, "error"
        ),
    )["layouts"]


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report added columns, removed columns and type changes across each feed's current files."""
    return column_drift(get_latest_versions(_read_upload_footers(spark, data_dir)))


def preview_rows(spark: SparkSession, data_dir: str, n_rows: int = 5) -> DataFrame:
    """Return the first rows of every uploaded Parquet file as JSON, regardless of schema."""
    files_df = _read_parquet_uploads(spark, data_dir).select("file_id", "file_bytes")
    depth = InspectionDepth(n_rows, preview_later_groups=False, check_first_group=True)
    return explode_previews(inspect_contents(spread(files_df), depth), ["file_id"])


def audit_landing_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Audit every uploaded Parquet file, reporting corrupt files instead of failing on them.

    Writes ``audit``, ``errors``, ``columns`` and ``previews``, and returns the audit.
    """
    depth = InspectionDepth(
        preview_rows=3, preview_later_groups=True, check_first_group=True
    )
    inspected_df = inspect_contents(
        spread(_read_parquet_uploads(spark, data_dir)), depth
    )
    files_df = checkpoint(with_sizes(inspected_df))
    common_cols = ["file_id", *PATH_COLUMNS, "status"]
    return write_tables(
        resolve_output_folder(spark, output, "upload-audit"),
        audit=files_df.select(
            *common_cols, "size_mib", "n_rows", "n_columns", "n_row_groups", "est_gib"
        ),
        errors=files_df.filter("error IS NOT NULL").select(*common_cols, "error"),
        columns=explode_columns(files_df, ["file_id"]),
        previews=explode_previews(files_df, ["file_id"]),
    )["audit"]


def load_feed(
    uploads_df: DataFrame, feed: str, layout: ColumnSpec, output: str
) -> DataFrame:
    """Load a feed's current files into one table, reading each with its own schema.

    Writes ``rows`` and, for files that cannot be decoded, ``quarantine``; returns the rows.
    Files are decoded first and rows from superseded versions are dropped afterwards, so that
    file contents never pass through a join.
    """
    folder = col("folder")
    files_df = parquet_uploads(
        uploads_df.filter((folder == feed) | folder.startswith(f"{feed}/"))
    )
    versions_df = files_df.select("file_id", *PATH_COLUMNS, "modified_at")
    superseded_df = checkpoint(
        versions_df.join(get_latest_versions(versions_df), "file_id", "left_anti")
    )
    decoded_df = bloom_anti_join(
        checkpoint(decode_files(spread(files_df), layout)), superseded_df, "file_id"
    )
    errors_df = decoded_df.filter("error IS NOT NULL").select("file_id", "error")
    return write_tables(
        output,
        rows=decoded_df.filter("error IS NULL").drop("error"),
        quarantine=files_df.select("file_id", *PATH_COLUMNS).join(errors_df, "file_id"),
    )["rows"]


def load_landing_impressions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the ``impressions`` feed into one table and quarantine its corrupt files."""
    uploads_df = read_table(spark, data_dir, UPLOADS)
    return load_feed(
        uploads_df,
        "impressions",
        IMPRESSIONS_SPEC,
        resolve_output_folder(spark, output, "feed"),
    )


def open_catalogue(spark: SparkSession, output: str) -> VersionedTable:
    """Open the stored catalogue, which describes the latest version of each uploaded path.

    A batch touches few folders, so partitioning by folder avoids rewriting most of the catalogue.
    """
    return VersionedTable(
        spark,
        join(output, "file_catalogue"),
        CATALOGUE_SCHEMA,
        hash_partition("folder"),
    )


def merge_uploads(
    catalogue: VersionedTable, batch_id: str, uploads_df: DataFrame
) -> None:
    """Audit and upsert one batch of uploads. An older version never replaces a newer one."""

    def upsert_latest(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return get_latest_versions(
            existing_df.unionByName(updates_df.select(*existing_df.columns))
        )

    footers_df = read_footers(parquet_uploads(uploads_df)).drop("columns")
    catalogue.merge(
        batch_id,
        footers_df.selectExpr("*", "status = 'ok' AS is_readable"),
        upsert_latest,
    )


def audit_catalog_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None, n_batches: int = 3
) -> DataFrame:
    """Upsert the uploads added since the last run into the stored catalogue, and return it.

    ``audited`` records the merged upload ids per batch. A batch is recorded only after its merge,
    so a failure between the two steps just replays the merge, which is idempotent.
    """
    output = resolve_output_folder(spark, output, "catalogue")
    catalogue = open_catalogue(spark, output)
    audited_path = join(output, "audited")
    uploads_df = read_table(spark, data_dir, UPLOADS)
    new_ids_df = uploads_df.select("file_id")
    if HadoopPath(spark, audited_path).is_folder():
        audited_ids_df = spark.read.schema(new_ids_df.schema).parquet(
            audited_path, recursiveFileLookup=True
        )
        new_ids_df = checkpoint(new_ids_df.join(audited_ids_df, "file_id", "left_anti"))
        # Late-arriving ids can fall between audited ones, which a range filter alone would reread.
        uploads_df, _ = BloomFilter(new_ids_df, col("file_id")).split(
            uploads_df, col("file_id")
        )
    for range_name, range_filter in build_range_filters(
        new_ids_df, "file_id", n_batches
    ).items():
        batch_id = f"{catalogue.n_merges()}-{range_name}"
        merge_uploads(catalogue, batch_id, uploads_df.filter(range_filter))
        write_table(new_ids_df.filter(range_filter), audited_path, batch_id)
    return catalogue.read()


def _read_parquet_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return parquet_uploads(read_table(spark, data_dir, UPLOADS))


def _read_upload_footers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_footers(_read_parquet_uploads(spark, data_dir))
