"""Point-in-time features from the event log and card payments, as of each impression."""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lower, struct, trim

from widesift.functions.columns import DEFAULT_ROLES, require_columns_absent
from widesift.functions.times import truncate_to_day
from widesift.operators.as_of import sum_as_of
from widesift.plans.impressions import CUSTOMER, KEY, OFFER, SHOWN_AT
from widesift.session import run_concurrently, setting
from widesift.sources.tables import DATA_TABLES, read_tables, union_all, write_tables
from widesift.sources.workspace import checkpoint, resolve_output_folder

HISTORY_COLUMN_TYPES = {
    "customer_shown": "bigint",
    "customer_clicked": "bigint",
    "offer_shown": "bigint",
    "offer_clicked": "bigint",
    "n_payments": "bigint",
    "spend": "double",
    "industry_spend": "double",
}
# This prefix marks the new columns as features for training.
PREFIX = f"{DEFAULT_ROLES.feature_prefix}_"

_AS_OF_KEY = "_moment"
# Target sort size per task: rows for the narrow as-of data, cells for the wide tables.
_TASK_ROWS = 200_000
_TASK_CELLS = 12_000_000


def write_with_history(
    train: DataFrame,
    test: DataFrame,
    events: DataFrame,
    transactions: DataFrame,
    offers: DataFrame,
    output: str,
) -> dict[str, DataFrame]:
    """Write ``train`` and ``test`` with the ``HISTORY_COLUMN_TYPES`` columns and read them back.

    To prevent data leakage, an event counts only after it was received, a click only after it also
    occurred, and a payment from the day after it was posted. Duplicates count once, and a null id,
    timestamp or industry has no history. Aggregates are computed on a narrow projection and joined
    back once.
    """
    as_of_key = struct(CUSTOMER, OFFER, SHOWN_AT).alias(_AS_OF_KEY)
    keys_df = union_all(df.select(as_of_key) for df in (train, test)).distinct()
    spark = train.sparkSession
    counts = run_concurrently(
        spark, [df.count for df in (train, test, events, transactions)]
    )
    n_train, n_test, n_events, n_payments = counts
    with _override_shuffle_partitions(
        spark, (n_train + n_test + max(2 * n_events, n_payments)) / _TASK_ROWS
    ):
        history = checkpoint(
            _compute_history_features(keys_df, events, transactions, offers)
        )

    def join_history(df: DataFrame) -> DataFrame:
        require_columns_absent(df, history.columns)
        joined = df.join(
            history.hint("merge"), as_of_key == history[_AS_OF_KEY], "left"
        )
        return joined.drop(_AS_OF_KEY).fillna(
            0, [PREFIX + name for name in HISTORY_COLUMN_TYPES]
        )

    n_cells = max(n_train * len(train.columns), n_test * len(test.columns))
    with _override_shuffle_partitions(
        spark, max(n_cells / _TASK_CELLS, (n_train + n_test) / _TASK_ROWS)
    ):
        return write_tables(output, train=join_history(train), test=join_history(test))


def add_history_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Add customer and offer history features to every training and test impression."""
    tables = read_tables(spark, data_dir, DATA_TABLES).values()
    written = write_with_history(
        *tables, resolve_output_folder(spark, output, "history")
    )
    history_exprs = [f"{PREFIX}{name} AS {name}" for name in HISTORY_COLUMN_TYPES]
    return union_all(
        df.selectExpr(
            f"'{source}' AS source", KEY, CUSTOMER, OFFER, SHOWN_AT, *history_exprs
        )
        for source, df in written.items()
    )


@contextmanager
def _override_shuffle_partitions(spark: SparkSession, tasks: float) -> Iterator[None]:
    """Temporarily set the shuffle partition count to ``tasks``, with a minimum of one per core.

    AQE coalescing is disabled because it sizes partitions by compressed bytes, and these rows need
    many times more memory during a sort.
    """
    n_partitions = max(math.ceil(tasks), spark.sparkContext.defaultParallelism)
    with (
        setting(spark, "spark.sql.shuffle.partitions", str(n_partitions)),
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"),
    ):
        yield


def _compute_history_features(
    keys_df: DataFrame, events: DataFrame, transactions: DataFrame, offers: DataFrame
) -> DataFrame:
    industries = offers.select(OFFER, _normalised_industry())
    impressions = checkpoint(
        keys_df.select(_AS_OF_KEY, f"{_AS_OF_KEY}.*").join(industries, OFFER, "left")
    )
    payments = checkpoint(
        transactions.distinct().select(
            CUSTOMER, _normalised_industry(), "posted_on", "amount"
        )
    )

    def count_events(key: str, name: str) -> DataFrame:
        spine = impressions.select(_AS_OF_KEY, key, col(SHOWN_AT).alias("known_at"))
        return sum_as_of(
            spine, _first_seen_events(events, key, name), [key], "known_at"
        )

    def sum_payments(by: list[str], *exprs: str) -> DataFrame:
        spine = impressions.select(
            _AS_OF_KEY, *by, truncate_to_day(col(SHOWN_AT)).alias("posted_on")
        )
        return sum_as_of(
            spine, payments.selectExpr(*by, "posted_on", *exprs), by, "posted_on"
        )

    unioned, *remaining_totals = run_concurrently(
        keys_df.sparkSession,
        [
            partial(count_events, CUSTOMER, "customer"),
            partial(count_events, OFFER, "offer"),
            partial(sum_payments, [CUSTOMER], "1 AS n_payments", "amount AS spend"),
            partial(sum_payments, [CUSTOMER, "industry"], "amount AS industry_spend"),
        ],
    )
    for totals in remaining_totals:
        unioned = unioned.unionByName(totals, allowMissingColumns=True)
    return unioned.groupBy(_AS_OF_KEY).agg(
        *(
            F.max(name).cast(dtype).alias(PREFIX + name)
            for name, dtype in HISTORY_COLUMN_TYPES.items()
        )
    )


def _first_seen_events(events: DataFrame, key: str, name: str) -> DataFrame:
    """Deduplicate events per key into impression and click rows with first-seen timestamps."""
    click_known_at = "IF(clicked_at IS NULL, NULL, greatest(received_at, clicked_at))"
    first_seen = events.groupBy(key, "id_event").agg(
        expr("min(received_at) AS shown"), expr(f"min({click_known_at}) AS clicked")
    )
    return first_seen.selectExpr(
        key,
        f"stack(2, shown, 1, 0, clicked, 0, 1) AS (known_at, {name}_shown, {name}_clicked)",
    )


def _normalised_industry() -> Column:
    return lower(trim("industry")).alias("industry")
