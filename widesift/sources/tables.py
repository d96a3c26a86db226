"""Read and write Parquet tables. A table is a single file or a directory of files."""

from collections.abc import Callable, Iterable, Sequence
from functools import partial, reduce

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from widesift.functions.columns import quote
from widesift.session import run_concurrently, setting
from widesift.sources.storage import join

TRAIN = "train_data"
TEST = "test_data"
EVENTS = "offer_events"
TRANSACTIONS = "card_transactions"
OFFERS = "offer_metadata"
UPLOADS = "landing_files"
LONG_TABLES = (TRAIN, TEST, EVENTS, TRANSACTIONS)
DATA_TABLES = (*LONG_TABLES, OFFERS)

SUFFIX = ".parquet"

JOB_ERRORS = (PySparkException, Py4JJavaError)

SUMMARY_TASKS_SETTING = "spark.widesift.maxSummaryTasks"

# Each open writer buffers a row group. Past this limit, a task sorts its remaining rows instead.
_MAX_CONCURRENT_WRITERS = 4


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the table ``name`` in ``data_dir``."""
    return join(data_dir, name + SUFFIX)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir`` using its stored schema."""
    return spark.read.parquet(table_path(data_dir, name))


def read_tables(
    spark: SparkSession, data_dir: str, names: Sequence[str]
) -> dict[str, DataFrame]:
    """Read several tables into a dict keyed by name, listing their files concurrently."""
    read_tasks = [partial(read_table, spark, data_dir, name) for name in names]
    return dict(zip(names, run_concurrently(spark, read_tasks)))


def for_each_table(
    spark: SparkSession,
    data_dir: str,
    names: Sequence[str],
    report_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``report_fn`` to each table and union the results, adding a ``table_name`` column."""
    return union_all(
        report_fn(table).select(lit(name).alias("table_name"), "*")
        for name, table in read_tables(spark, data_dir, names).items()
    )


def get_read_failure_reason(error: Exception) -> str | None:
    """Return Spark's error message if a job failed because a file could not be decoded."""
    return next(
        (line for line in str(error).splitlines() if "FAILED_READ_FILE" in line), None
    )


def find_unreadable_columns(table: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Bisect ``columns`` to find those with corrupt data, and map each to its read error."""
    try:
        table.selectExpr(*map(quote, columns)).write.format("noop").mode(
            "append"
        ).save()
        return {}
    except JOB_ERRORS as error:
        if not (reason := get_read_failure_reason(error)):
            raise
    if len(columns) <= 1:
        return dict.fromkeys(columns, reason)
    mid = len(columns) // 2
    return find_unreadable_columns(table, columns[:mid]) | find_unreadable_columns(
        table, columns[mid:]
    )


def write_table(table: DataFrame, output: str, name: str) -> DataFrame:
    """Overwrite ``output/name`` with a table and return a DataFrame over the written files.

    A local relation, such as one from ``create_local_df``, is written as a single file rather than
    one per core.
    """
    path = join(output, name)
    output_df = table.coalesce(1) if table.isLocal() else table
    output_df.write.mode("overwrite").parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def write_tables(output: str, /, **tables: DataFrame) -> dict[str, DataFrame]:
    """Write tables concurrently with ``write_table``, using each keyword as the table name."""
    spark = next(iter(tables.values())).sparkSession
    write_tasks = [
        partial(write_table, table, output, name) for name, table in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, write_tasks)))


def write_partitioned(
    table: DataFrame, output: str, name: str, partition_col: str
) -> DataFrame:
    """Write a table partitioned by ``partition_col`` in one pass, overwriting all partitions.

    Each ``output/name/<partition_col>=<value>`` can be read as a standalone table of the other
    columns. Tasks use concurrent writers, one per partition value, because sorting wide rows would
    spill many times their stored size.
    """
    path = join(output, name)
    writer = table.write.mode("overwrite").option("partitionOverwriteMode", "static")
    with setting(
        table.sparkSession,
        "spark.sql.maxConcurrentOutputFileWriters",
        str(_MAX_CONCURRENT_WRITERS),
    ):
        writer.partitionBy(partition_col).parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, such as one per column or per model.

    Converting through Arrow produces a local relation, which gives the optimizer size statistics
    and needs no Python worker.
    """
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def spread(df: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores before expensive per-row work.

    A scan with at least one partition per core, as any large table has, is not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or df.rdd.getNumPartitions() >= parallelism:
        return df
    return df.repartition(parallelism)


def coalesce_scan(df: DataFrame) -> DataFrame:
    """Cap the number of partitions in a large scan without a shuffle.

    Use this when each task emits a fixed-size summary, such as a matrix or a sketch, regardless of
    its input size. The number of summaries to merge then stays bounded as the table grows. Set
    ``spark.widesift.maxSummaryTasks`` (default 10,000) to a few times the cluster's core count.
    """
    return df.coalesce(int(df.sparkSession.conf.get(SUMMARY_TASKS_SETTING, "10000")))
