"""Tests that streaming results match batch results across micro-batches, restarts and replays."""

from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, split, to_date

from tests import odd_tables
from tests.helpers import assert_matches_sql, assert_rows_equal, stored
from widesift.plans import monitoring, monitoring_sql, uploads
from widesift.plans.impressions import DAY, with_day
from widesift.sources.tables import EVENTS, TRAIN, UPLOADS, read_table, table_path
from widesift.streaming.monitors import monitor_classes
from widesift.streaming.sources import stream_table


def run_stream_with_restarts(spark, job, name: str, data_dir: Path, output: str):
    """Write a table's part files newest first, restarting the streaming job for each one.

    The last checkpoint commit is deleted after every run to simulate a crash between the sink
    write and the commit, so the next run replays the micro-batch.
    """
    for part, rows in enumerate(
        reversed(odd_tables.split_table(odd_tables.make_all_tables()[name]))
    ):
        odd_tables.write_part(data_dir, name, part, rows)
        job(spark, str(data_dir), output)
        [commits_dir] = Path(output).glob("*_checkpoint/commits")
        (commits_dir / str(part)).unlink()
        (commits_dir / f".{part}.crc").unlink(missing_ok=True)
    return job(spark, str(data_dir), output)


@pytest.mark.parametrize(
    ("job", "name", "statement"),
    [
        (
            monitoring.stream_class_distribution,
            TRAIN,
            monitoring_sql.DAILY_CLASS_COUNTS,
        ),
        (monitoring.stream_column_profile, TRAIN, monitoring_sql.FEATURE_PROFILE),
        (
            monitoring.stream_event_id_uniqueness,
            EVENTS,
            monitoring_sql.HOURLY_DISTINCT_IDS,
        ),
    ],
    ids=["classes", "features", "ids"],
)
def test_monitor_counts_rows_exactly_once(
    spark, tmp_path, output, job, name, statement
):
    assert_matches_sql(
        run_stream_with_restarts(spark, job, name, tmp_path, output),
        statement,
        tmp_path,
    )


def test_id_monitor_reads_only_state_partitions_for_days_in_batch(
    spark, tmp_path, output
):
    def ingest_events(part: int, days: list[int]):
        ids = dict.fromkeys(["id_event", "id2", "id3"], days)
        shown_at = pa.array(
            [datetime(2024, 3, day, 9) for day in days], odd_tables.TIMESTAMP_TYPE
        )
        odd_tables.write_part(
            tmp_path, EVENTS, part, pa.table({**ids, "shown_at": shown_at})
        )
        return monitoring.stream_event_id_uniqueness(spark, str(tmp_path), output)

    ingest_events(0, [1, 2, 3, 4, 5])
    _, *middle_files, _ = sorted(
        Path(output).glob("seen_ids/versions/*/part=*/*.parquet")
    )
    assert len(middle_files) == 3
    for file in middle_files:
        file.write_bytes(b"damage made up for the test")
    assert_matches_sql(
        ingest_events(1, [1, 5, 6]), monitoring_sql.HOURLY_DISTINCT_IDS, tmp_path
    )


def test_upload_monitor_matches_batch_audit(spark, odd_dir, tmp_path, output):
    actual = run_stream_with_restarts(
        spark, monitoring.stream_file_audit, UPLOADS, tmp_path, output
    )
    modified_times_df = read_table(spark, odd_dir, UPLOADS).select(
        "file_id", "modified_at"
    )
    expected = (
        uploads.audit_landing_files(spark, odd_dir)
        .join(modified_times_df, "file_id")
        .fillna(0)
        .groupBy(split("folder", "/")[0], to_date("modified_at"))
        .agg(
            count("*"),
            expr("bigint(sum(size_mib) * 1048576)"),
            expr("count_if(status = 'bad_footer')"),
            F.sum("n_rows"),
            F.sum("n_row_groups"),
        )
    )
    assert_rows_equal(actual, expected)
    assert sorted(row["file_id"] for row in stored(output, "quarantine")) == [
        7,
        14,
        15,
        16,
    ]


def test_running_monitor_processes_one_file_per_micro_batch(spark, odd_dir, output):
    stream_df = with_day(
        stream_table(spark, table_path(odd_dir, TRAIN), files_per_batch=1)
    )
    job = monitor_classes(stream_df, [DAY], output)
    query = job.start(every="0 seconds")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert len(list(Path(output).glob("class_counts/commits/0*"))) == 3
    assert_matches_sql(job.read(), monitoring_sql.DAILY_CLASS_COUNTS, odd_dir)
