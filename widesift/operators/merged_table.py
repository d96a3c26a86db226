"""A versioned Parquet table with exactly-once batch merges."""

import re
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import StructType

from widesift.operators.ordering import keep_last
from widesift.sources.storage import HadoopPath, count_sequential_files, join
from widesift.sources.tables import create_local_df, write_partitioned
from widesift.sources.workspace import checkpoint

N_PARTITIONS = 256
# A partition with this many segment directories is compacted into one on its next append.
MAX_SEGMENTS = 8

# Takes the existing rows and a batch's changes, and returns the replacement rows.
MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]


def hash_partition(name: str) -> Column:
    """Hash a column into one of ``N_PARTITIONS`` partition IDs for a ``VersionedTable``."""
    return pmod(xxhash64(name), N_PARTITIONS)


class VersionedTable:
    """A table that writes a new version on each merge, since Parquet cannot be updated in place.

    A version becomes visible once the next numbered record appears in ``commits``. The record holds
    the batch ID, so publishing the data and recording the batch are one atomic step: a failure
    before the commit leaves the last version readable and the batch pending. Records are looked up
    by name, never by directory listing. Assumes a single writer at a time.

    A table that grows with the data is partitioned by ``split_by``, a non-null integer expression.
    A merge then reads and rewrites only the affected partitions, and the commit record maps each
    partition to its current segment directories.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        split_by: Column | None = None,
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._split_by = split_by
        self._versions = join(path, "versions")
        self._n_known = 0
        self._written: set[str] = set()

    def read(self, parts: Iterable[int] | None = None) -> DataFrame:
        """Read the latest version, or selected partitions of it; empty before the first merge."""
        manifest = self._folders()
        return self._read_parts(
            manifest, manifest if parts is None else map(_partition_name, parts)
        )

    def n_merges(self) -> int:
        """Return the number of commits."""
        self._n_known = count_sequential_files(self._commit, self._n_known)
        return self._n_known

    def has_merged(self, batch_id: str | int) -> bool:
        """Return whether the batch has already been committed."""
        attempt = self._attempt(batch_id).read_record()
        commit = attempt and self._commit(attempt["commit"]).read_record()
        return bool(commit) and commit["batch"] == str(batch_id)

    def merge(
        self, batch_id: str | int, changes_df: DataFrame, merge_fn: MergeFunction
    ) -> None:
        """Merge a batch's changes into the table, skipping batches that are already committed."""
        self._write(batch_id, changes_df, merge_fn, rewrite_from=1)

    def append(self, batch_id: str | int, rows: DataFrame, order: str) -> None:
        """Append rows sorted by ``order``; partitions are compacted only at ``MAX_SEGMENTS``."""
        self._write(batch_id, rows, DataFrame.unionByName, MAX_SEGMENTS, [order])

    def upsert(
        self, batch_id: str | int, changes_df: DataFrame, keys: Sequence[str]
    ) -> None:
        """Insert rows with new keys and replace rows with existing keys; matching is null-safe."""

        def upsert_rows(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
            combined_df = incoming_df.withColumn("_is_new", lit(True)).unionByName(
                existing_df.withColumn("_is_new", lit(False))
            )
            return keep_last(combined_df, keys, ["_is_new"])

        self.merge(batch_id, changes_df, upsert_rows)

    def add(self, batch_id: str | int, counts: DataFrame, keys: Sequence[str]) -> None:
        """Add a batch's counts to the existing counts for the same keys."""

        def sum_counts(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
            sums = (
                F.sum(name).alias(name)
                for name in existing_df.columns
                if name not in keys
            )
            return (
                incoming_df.select(*existing_df.columns)
                .unionByName(existing_df)
                .groupBy(*keys)
                .agg(*sums)
            )

        self.merge(batch_id, counts, sum_counts)

    def _write(
        self,
        batch_id: str | int,
        changes_df: DataFrame,
        merge_fn: MergeFunction,
        rewrite_from: int,
        order: Sequence[str] = (),
    ) -> None:
        """Commit a batch, rewriting affected partitions with at least ``rewrite_from`` segments."""
        if self.has_merged(batch_id):
            return
        old_manifest = self._folders()
        commit_number = self.n_merges()
        partition_expr, affected_partitions = lit(0), list(old_manifest)
        if self._split_by is not None:
            partition_expr, changes_df = self._split_by, checkpoint(changes_df)
            affected_partitions = [
                _partition_name(value)
                for (value,) in changes_df.select(partition_expr).distinct().collect()
            ]
        to_rewrite = [
            key
            for key in affected_partitions
            if len(old_manifest.get(key, ())) >= rewrite_from
        ]

        version_dir = f"{commit_number:010d}-{batch_id}"
        existing_df = self._read_parts(old_manifest, to_rewrite)
        merged_df = (
            merge_fn(existing_df, changes_df)
            .to(existing_df.schema)
            .withColumn("part", partition_expr)
        )
        sorted_df = merged_df.hint("rebalance", "part").sortWithinPartitions(
            "part", *order
        )
        write_partitioned(sorted_df, self._versions, version_dir, "part")
        new_manifest = {
            key: segments
            for key, segments in old_manifest.items()
            if key not in to_rewrite
        }
        for key in HadoopPath(self._spark, join(self._versions, version_dir)).names():
            if key.startswith("part="):
                new_manifest[key] = [*new_manifest.get(key, ()), join(version_dir, key)]
                self._written.add(join(version_dir, key))
        self._attempt(batch_id).write_record({"commit": commit_number})
        self._commit(commit_number).publish_record(
            {"batch": str(batch_id), "parts": new_manifest}
        )
        self._drop_own_folders(
            keep=set().union(*old_manifest.values(), *new_manifest.values())
        )

    def _commit(self, number: int) -> HadoopPath:
        return HadoopPath(self._spark, join(self._path, "commits", f"{number:010d}"))

    def _attempt(self, batch_id: str | int) -> HadoopPath:
        """Return the path of the record holding the batch's last attempted commit number."""
        if not re.fullmatch(r"\w[\w.=-]*", str(batch_id)):
            raise ValueError(f"The batch id {batch_id!r} cannot be part of a file name")
        return HadoopPath(self._spark, join(self._path, "batches", str(batch_id)))

    def _folders(self) -> dict[str, list[str]]:
        """Return the latest manifest, which maps each partition to its segment directories."""
        n_commits = self.n_merges()
        return self._commit(n_commits - 1).read_record()["parts"] if n_commits else {}

    def _read_parts(
        self, manifest: dict[str, list[str]], parts: Iterable[str]
    ) -> DataFrame:
        paths = [
            join(self._versions, segment)
            for key in parts
            for segment in manifest.get(key, ())
        ]
        if not paths:
            return create_local_df(self._spark, [], self._schema)
        reader = self._spark.read.schema(self._schema)
        return reader.parquet(*paths, recursiveFileLookup=True)

    def _drop_own_folders(self, keep: set[str]) -> None:
        """Delete stale segments written by this instance, leaving those of other writers intact.

        The previous version is also retained, since readers may still be using it.
        """
        for segment in self._written - keep:
            HadoopPath(self._spark, join(self._versions, segment)).remove()
        self._written &= keep


def _partition_name(value: int) -> str:
    return f"part={value}"
