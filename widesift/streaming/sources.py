"""Streaming Parquet sources and the required schemas for the event and upload feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from widesift.sources.storage import HadoopPath

UPLOAD_SCHEMA = "file_id bigint, folder string, file_name string, modified_at timestamp_ntz, file_bytes binary"
EVENT_SCHEMA = "id_event bigint, id2 bigint, id3 bigint, shown_at timestamp_ntz"

FILES_PER_BATCH = 10_000


def stream_table(
    spark: SparkSession,
    path: str,
    schema: str | StructType | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read a Parquet table as a stream, inferring the schema from existing files by default."""
    schema = schema or spark.read.parquet(path).schema
    hadoop_path = HadoopPath(spark, path)
    if hadoop_path.is_file():
        # The file source requires a directory or a glob, so match a single file with a glob.
        parent_dir, _, file_name = hadoop_path.uri().rpartition("/")
        path = f"{parent_dir}/{{{file_name}}}"
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(path)
