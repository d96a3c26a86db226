"""Exact hourly distinct ID counts over a stream with arbitrarily late data.

Without a watermark, ``dropDuplicates`` would keep every ID in the state store indefinitely and
send all rows for a hot key to one task. Instead, each micro-batch is deduplicated and anti-joined
against the ``seen_ids`` table. New IDs are appended to that table and added to the hourly counts.
The table is partitioned by day, so a batch reads only the hours it contains, regardless of how
much history is stored.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, unix_date

from widesift.functions.columns import column, quote
from widesift.functions.times import truncate_to_day, truncate_to_hour
from widesift.operators.cells import unpivot
from widesift.operators.merged_table import VersionedTable
from widesift.sources.storage import join
from widesift.streaming.monitors import StreamJob, create_checkpointed_writer

_HOUR_COLUMN = "hour_start"
_DEDUP_KEYS = [_HOUR_COLUMN, "column_name", "cell"]
_SEEN_SCHEMA = (
    f"{_HOUR_COLUMN} timestamp_ntz, column_name string, cell bigint, batch bigint"
)


def monitor_distinct_ids(
    df: DataFrame, time_col: str, counts: Mapping[str, str], output: str
) -> StreamJob:
    """Maintain ``hourly_ids``: each hour's ``n_rows`` and a distinct count per integer ID column.

    ``counts`` maps each output column name to the ID column it counts.
    """
    schema = f"{_HOUR_COLUMN} timestamp_ntz, " + ", ".join(
        f"{c} bigint" for c in ["n_rows", *counts]
    )
    hourly = VersionedTable(df.sparkSession, join(output, "hourly_ids"), schema)
    ids_df = unpivot(
        df.withColumn(_HOUR_COLUMN, truncate_to_hour(column(time_col))),
        {
            count_col: f"CAST({quote(id_col)} AS BIGINT)"
            for count_col, id_col in counts.items()
        },
        "BIGINT",
        keep=[_HOUR_COLUMN],
    )
    seen = VersionedTable(
        df.sparkSession, join(output, "seen_ids"), _SEEN_SCHEMA, _day_number()
    )
    write_batch = partial(_store_batch, hourly, seen, list(counts))
    return StreamJob(
        create_checkpointed_writer(ids_df, output, "hourly_ids").foreachBatch(
            write_batch
        ),
        hourly.read,
    )


def _store_batch(
    hourly: VersionedTable,
    seen: VersionedTable,
    counts: list[str],
    batch: DataFrame,
    batch_id: int,
) -> None:
    if hourly.has_merged(batch_id):
        return
    id_counts_df = batch.groupBy(*_DEDUP_KEYS).count().persist()
    try:
        batch_hours = (
            id_counts_df.select(col(_HOUR_COLUMN).cast("string"), _day_number())
            .distinct()
            .collect()
        )
        ids_df = id_counts_df.filter("cell IS NOT NULL").select(*_DEDUP_KEYS)
        seen_df = _read_seen_ids(seen, batch_hours)
        unseen_df = ids_df.join(
            seen_df,
            [ids_df[key].eqNullSafe(seen_df[key]) for key in _DEDUP_KEYS],
            "left_anti",
        )
        seen.append(
            batch_id, unseen_df.withColumn("batch", lit(batch_id)), order=_HOUR_COLUMN
        )
        # Read the new IDs back so that a retry after a failure here produces the same counts.
        new_ids_df = _read_seen_ids(seen, batch_hours).filter(col("batch") == batch_id)
        new_id_counts_df = (
            new_ids_df.groupBy(_HOUR_COLUMN).pivot("column_name", counts).count()
        )
        # Unpivoting emits every input row once per ID column, so any one gives the row count.
        first_column_df = id_counts_df.filter(col("column_name") == counts[0])
        row_counts_df = first_column_df.selectExpr(_HOUR_COLUMN, "count AS n_rows")
        increments_df = row_counts_df.unionByName(
            new_id_counts_df, allowMissingColumns=True
        ).fillna(0)
        hourly.add(batch_id, increments_df, [_HOUR_COLUMN])
    finally:
        id_counts_df.unpersist()


def _read_seen_ids(
    seen: VersionedTable, batch_hours: list[tuple[str | None, int]]
) -> DataFrame:
    """Read the stored IDs for the given (hour string, day number) pairs."""
    hours = [lit(hour).cast("timestamp_ntz") for hour, _ in batch_hours if hour]
    seen_df = seen.read({day for _, day in batch_hours})
    return seen_df.filter(col(_HOUR_COLUMN).isNull() | col(_HOUR_COLUMN).isin(hours))


def _day_number() -> Column:
    """Return days since the Unix epoch, or an out-of-range sentinel for null timestamps."""
    return coalesce(unix_date(truncate_to_day(col(_HOUR_COLUMN))), lit(2**31 - 1))
