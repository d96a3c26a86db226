"""Incremental ingestion: track which of a table's files are not yet in a stored summary."""

import re
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from widesift.sources.storage import HadoopPath, count_sequential_files, join
from widesift.sources.tables import write_table

_FILE_KEY_COLUMNS = ["path", "length", "modificationTime"]


class IncrementalBatch(NamedTuple):
    """Rows from the new files in one listing, or all rows on a full refresh (``starts_anew``)."""

    number: int
    rows: DataFrame
    starts_anew: bool


class IngestionLog:
    """Log of a table's file listings, one per detected change, with the new files flagged."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._listings = join(path, "listings")
        self._records = join(path, "records")

    def due(self, table_path: str) -> Iterator[IncrementalBatch]:
        """Yield any uncommitted batch, then a batch of the files added since.

        A batch's file list is persisted before it is yielded, and the batch is committed when the
        caller requests the next one. A modified or deleted file triggers a full refresh instead.
        """
        files_df = self._spark.read.load(
            table_path, "binaryFile", recursiveFileLookup=True
        ).select(_FILE_KEY_COLUMNS)
        batch_id = count_sequential_files(partial(self._record, "begun"))
        seen_df = (
            self._listing(batch_id - 1).select(_FILE_KEY_COLUMNS)
            if batch_id
            else files_df.limit(0)
        )
        full_refresh = not seen_df.join(
            files_df, _FILE_KEY_COLUMNS, "left_anti"
        ).isEmpty()
        if full_refresh:
            seen_df = seen_df.limit(0)
        elif batch_id and not self._record("finished", batch_id - 1).is_file():
            yield from self._deliver(table_path, batch_id - 1)

        listing_df = files_df.join(
            seen_df.withColumn("is_new", lit(False)), _FILE_KEY_COLUMNS, "left"
        ).fillna(True)
        if full_refresh or not listing_df.filter("is_new").isEmpty():
            write_table(listing_df, self._listings, str(batch_id))
            self._record("begun", batch_id).publish_record(
                {"starts_anew": full_refresh}
            )
            yield from self._deliver(table_path, batch_id)

    def _deliver(self, table_path: str, batch_id: int) -> Iterator[IncrementalBatch]:
        # Collecting is fine here: scan planning loads the file paths on the driver anyway.
        new_files = self._listing(batch_id).filter("is_new").select("path").collect()
        escaped_paths = [
            re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for (path,) in new_files
        ]
        reader = self._spark.read.schema(self._spark.read.parquet(table_path).schema)
        if HadoopPath(self._spark, table_path).is_folder():
            reader = reader.option("basePath", table_path)
        yield IncrementalBatch(
            batch_id,
            reader.parquet(*escaped_paths),
            **self._record("begun", batch_id).read_record()
        )
        self._record("finished", batch_id).publish_record({})

    def _listing(self, batch_id: int) -> DataFrame:
        return self._spark.read.parquet(join(self._listings, str(batch_id)))

    def _record(self, status: str, batch_id: int) -> HadoopPath:
        return HadoopPath(self._spark, join(self._records, status, str(batch_id)))
