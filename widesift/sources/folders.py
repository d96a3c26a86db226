"""Distributed file listing for the Parquet tables in a folder, run on the executors.

Spark's ``binaryFile`` source skips zero-byte files and entries whose names start with an
underscore, both of which an audit needs to include.
"""

import os
from collections.abc import Iterator
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import left, length, substring_index

from widesift.errors import DataError
from widesift.sources.storage import HadoopPath, join
from widesift.sources.tables import SUFFIX, create_local_df

_ENTRY_SCHEMA = "table_name string, path string, size_bytes bigint"
_ARROW_ENTRY_SCHEMA = pa.schema(
    {"table_name": pa.string(), "path": pa.string(), "size_bytes": pa.int64()}
)
_ENTRIES_PER_BATCH = 10_000

# Maps Hadoop URI schemes to their PyArrow equivalents.
_SCHEME_ALIASES = {"s3a": "s3", "s3n": "s3"}


def list_tables(spark: SparkSession, folder: str) -> DataFrame:
    """List the folder's top-level ``*.parquet`` entries; ``size_bytes`` is null for subfolders."""
    folder_path = HadoopPath(spark, folder)
    if not folder_path.is_folder():
        raise DataError(f"There is no folder at {folder}")
    root_df = create_local_df(spark, [(None, folder_path.uri(), None)], _ENTRY_SCHEMA)
    basename = substring_index("path", "/", -1)
    return (
        root_df.mapInArrow(
            partial(_expand_folders, recursive=False, hidden=True), _ENTRY_SCHEMA
        )
        .filter(basename.endswith(SUFFIX))
        .withColumn("table_name", left(basename, length(basename) - len(SUFFIX)))
    )


def list_files(tables_df: DataFrame) -> DataFrame:
    """Expand the output of ``list_tables`` into data files, distributed evenly across tasks.

    Each table's partition folders are also distributed, so a large table is listed in parallel.
    Marker and checksum files, whose names start with ``_`` or ``.``, are excluded.
    """
    n_partitions = int(tables_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    entries_df = tables_df
    for recursive in (False, True):
        expand = partial(_expand_folders, recursive=recursive, hidden=False)
        entries_df = entries_df.repartition(n_partitions, "path").mapInArrow(
            expand, _ENTRY_SCHEMA
        )
    return entries_df.repartition(n_partitions, "path")


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop path (not percent-encoded) to a PyArrow filesystem and path."""
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), os.path.normpath("/" + rest.lstrip("/"))
    return fs.FileSystem.from_uri(
        f"{_SCHEME_ALIASES.get(scheme, scheme)}:{quote(rest, safe='/:@')}"
    )


def _expand_folders(
    batches: Iterator[pa.RecordBatch], recursive: bool, hidden: bool
) -> Iterator[pa.RecordBatch]:
    """Pass file entries through and replace each folder entry with its contents."""
    for batch in batches:
        yield batch.filter(batch["size_bytes"].is_valid()).cast(_ARROW_ENTRY_SCHEMA)
        for folder in batch.filter(batch["size_bytes"].is_null()).to_pylist():
            filesystem, base_path = resolve_filesystem(folder["path"])
            entries = []
            for info in filesystem.get_file_info(
                fs.FileSelector(base_path, recursive=recursive)
            ):
                rel_path = info.path[len(base_path) :].strip("/")
                if (info.is_file or not recursive) and (
                    hidden or not _is_hidden(rel_path)
                ):
                    path = join(folder["path"], rel_path)
                    size = info.size if info.is_file else None
                    entries.append({**folder, "path": path, "size_bytes": size})
                if len(entries) == _ENTRIES_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(entries, _ARROW_ENTRY_SCHEMA)
                    entries = []
            yield pa.RecordBatch.from_pylist(entries, _ARROW_ENTRY_SCHEMA)


def _is_hidden(path: str) -> bool:
    return any(
        part[0] == "." or (part[0] == "_" and "=" not in part)
        for part in path.split("/")
    )
