"""Exact-size samples, splits and folds that depend only on the data and the seed.

``sample`` and ``randomSplit`` give approximate sizes and change with the partitioning. Here every
row gets a pseudo-random 64-bit *sampling ID* from its key and its row number within that key, so
even exact duplicates are sampled independently. Selecting k rows means taking the k lowest hashes
of those IDs: the cutoff is computed from the key columns alone, then used to filter the wide rows.
There is no global sort or partitioning by class, and rows with a unique key are never shuffled.
"""

import math
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    least,
    lit,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from widesift.errors import DataError
from widesift.functions.columns import DEFAULT_ROLES, Roles, column, column_types, quote
from widesift.operators.key_filter import BloomFilter, might_contain
from widesift.operators.ordering import running_totals
from widesift.sources.tables import create_local_df
from widesift.sources.workspace import checkpoint

SEED = 42
SAMPLING_ID = "_ticket"
ROW_INDEX = "_seat"

# Keys with more rows than this are treated as skewed and numbered across several tasks.
HOT_KEY_ROWS = 10_000

_KEY = "_key"
_CONTENT_HASH = "_content"
_COUNT = "_count"
_REPEAT = "_repeat"
# Hashes are uniform, so their leading bits split them into 16,384 evenly sized buckets.
_BUCKET_BITS = 14

IDENTITY_COLUMNS = (_KEY, _CONTENT_HASH)


class Lottery:
    """Assigns deterministic sampling IDs to the rows of a table whose ``keys`` need not be unique.

    ``entries`` holds every row's sampling ID and the key columns in ``output_keys`` (all by
    default). It is derived from the row count per key. ``issue`` adds the same IDs to full rows.
    """

    def __init__(
        self,
        table: DataFrame,
        keys: Sequence[str],
        seed: int = SEED,
        output_keys: Sequence[str] | None = None,
    ):
        self._key_hash = hash_columns(table, keys)
        self._seed = seed
        self._shown = [
            column(name) for name in (keys if output_keys is None else output_keys)
        ]
        self._counts = checkpoint(_count_keys(table, self._key_hash, self._shown))
        self._most = self._counts.agg(F.max(_COUNT)).first()[0] or 0
        self.entries = _entries(self._counts, seed).select(*self._shown, SAMPLING_ID)

    @classmethod
    def for_labels(
        cls, table: DataFrame, roles: Roles = DEFAULT_ROLES, seed: int = SEED
    ) -> "Lottery":
        """Identify rows by key and target, or by all columns if the table has no key."""
        output_keys = [*roles.keys(table), roles.target]
        return cls(
            table,
            output_keys if roles.keys(table) else table.columns,
            seed,
            output_keys,
        )

    def issue(self, rows: DataFrame) -> DataFrame:
        """Add ``SAMPLING_ID`` to unmodified table rows. Each key present must have all its rows."""
        return self._issue(rows.withColumn(_KEY, self._key_hash))

    def identify(self, rows: DataFrame) -> DataFrame:
        """Add ``IDENTITY_COLUMNS``, which determine the sampling IDs, to unmodified table rows.

        The content hash only orders rows within a key, so it is skipped for known unique keys.
        """
        if set(IDENTITY_COLUMNS) <= set(rows.columns):
            return rows
        if self._most <= 1:
            return rows.withColumns({_KEY: self._key_hash, _CONTENT_HASH: lit(0)})
        maybe_duplicate = might_contain(
            self._counts.filter(col(_COUNT) > 1), col(_KEY), self._key_hash
        )
        content_hash = when(
            maybe_duplicate, hash_columns(rows, rows.columns, self._key_hash)
        )
        return rows.withColumns({_KEY: self._key_hash, _CONTENT_HASH: content_hash})

    def deal(self, rows: DataFrame, n_partitions: int) -> DataFrame:
        """Add IDs as ``issue`` does, and repartition evenly by a hash, added as ``ROW_INDEX``.

        Without hot keys this is the key hash, so row numbering reuses the same shuffle.
        Rows that already have ``IDENTITY_COLUMNS`` need only those and the output keys, so other
        columns can be pruned before the shuffle without changing any sampling ID.
        """
        identified_df = self.identify(rows)
        if self._most > HOT_KEY_ROWS:
            assigned_df = self._issue(identified_df)
            return assigned_df.withColumn(ROW_INDEX, col(SAMPLING_ID)).repartition(
                n_partitions, ROW_INDEX
            )
        partitioned_df = identified_df.repartition(n_partitions, _KEY)
        numbered_df = partitioned_df.withColumn(_REPEAT, _repeat(self._shown))
        with_ids_df = numbered_df.withColumn(SAMPLING_ID, _ticket(self._seed))
        return with_ids_df.withColumnRenamed(_KEY, ROW_INDEX).drop(
            _CONTENT_HASH, _REPEAT
        )

    def _issue(self, keyed_df: DataFrame) -> DataFrame:
        numbered_df = keyed_df.withColumn(_REPEAT, lit(0))
        if self._most > 1:
            duplicate_keys = self._counts.filter(col(_COUNT) > 1)
            candidate_df, unique_df = BloomFilter(duplicate_keys, col(_KEY)).split(
                keyed_df, col(_KEY)
            )
            numbered_unique_df = unique_df.drop(_CONTENT_HASH).withColumn(
                _REPEAT, lit(0)
            )
            numbered_df = numbered_unique_df.unionByName(
                _number_rows_per_key(
                    candidate_df, self._shown, duplicate_keys, self._most
                )
            )
        return numbered_df.withColumn(SAMPLING_ID, _ticket(self._seed)).drop(
            _KEY, _REPEAT
        )


class RandomOrder:
    """A random ordering of rows with sampling IDs, stratified by class if a ``label`` is given.

    Rows with a null label are excluded. Orderings with different salts are independent.
    """

    def __init__(self, entries: DataFrame, salt: str, label: Column | None = None):
        self._draw = _draw(salt)
        self._stratum = lit(0) if label is None else label
        self._entries = entries.select(
            self._stratum.alias("stratum"),
            shiftright(self._draw, 64 - _BUCKET_BITS).alias("bucket"),
            self._draw.alias("draw"),
        ).filter("stratum IS NOT NULL")
        histogram = self._entries.groupBy("stratum", "bucket").count().collect()
        buckets = defaultdict(dict)
        for stratum, bucket, n in sorted(histogram):
            buckets[stratum][bucket] = n
        self._buckets = dict(buckets)
        self.sizes = {
            stratum: sum(counts.values()) for stratum, counts in buckets.items()
        }

    def first(self, quotas: Sequence[Mapping[int, int]]) -> list[Column]:
        """Return a predicate per quota that selects exactly that many rows from each stratum."""
        cutoffs = self._draws_at(
            {item for quota in quotas for item in quota.items() if item[1]}
        )
        conditions = []
        for quota in quotas:
            condition = lit(False)
            for stratum, rank in quota.items():
                if rank:
                    condition |= (self._stratum == stratum) & (
                        self._draw <= cutoffs[stratum, rank]
                    )
            conditions.append(condition)
        return conditions

    def samples(self, sizes: Iterable[int]) -> list[Column]:
        """Return a predicate per size that selects that many rows per stratum, or all if fewer."""
        return self.first(
            [{s: min(size, n) for s, n in self.sizes.items()} for size in sizes]
        )

    def _draws_at(self, ranks: set[tuple[int, int]]) -> dict[tuple[int, int], int]:
        """Look up the hash at each (stratum, rank), sorting only the buckets that contain one."""
        positions = []
        for stratum, rank in ranks:
            counts = self._buckets[stratum]
            offsets = list(accumulate(counts.values(), initial=0))
            index = bisect_left(offsets, rank) - 1
            positions.append(
                (stratum, rank, list(counts)[index], rank - offsets[index])
            )
        lookup_df = create_local_df(
            self._entries.sparkSession,
            positions,
            "stratum int, rank long, bucket long, place long",
        )
        bucket_window = Window.partitionBy("stratum", "rank").orderBy("draw")
        cutoffs_df = (
            self._entries.join(broadcast(lookup_df), ["stratum", "bucket"])
            .withColumn("position", F.row_number().over(bucket_window))
            .filter("position = place")
        )
        return {(row.stratum, row.rank): row.draw for row in cutoffs_df.collect()}


def sample_by_lowest_hash(
    rows: DataFrame, hash_col: Column, size: int, n_rows: int
) -> DataFrame:
    """Return the ``size`` of ``n_rows`` rows with the lowest 64-bit ``hash_col``, in hash order.

    A plain top-n would fetch that many rows from every partition. Hashes are uniform, so a
    pre-filter can drop nearly all surplus rows; the safety margin is over ten standard deviations.
    """
    fraction = min((size + 11 * math.sqrt(size) + 100) / max(n_rows, 1), 1)
    return (
        rows.filter(hash_col <= int(fraction * 2**64) - 2**63 - 1)
        .orderBy(hash_col)
        .limit(size)
    )


def exact_samples(
    table: DataFrame, keys: Sequence[str], sizes: Sequence[int], seed: int = SEED
) -> dict[int, DataFrame]:
    """Draw a uniform sample without replacement of each size; larger ones contain the smaller.

    Keys are counted once and the lowest hashes taken as a top-n, so the largest sample's keys must
    fit in one task. Only the rows of those keys are shuffled. ``RandomOrder`` has no such limit.
    """
    key_hash = hash_columns(table, keys)
    sample_hash = _draw("sample").alias("draw")
    entries = _entries(_count_keys(table, key_hash, []), seed).select(
        _KEY, _COUNT, sample_hash
    )
    top_n = sample_by_lowest_hash(
        entries, col("draw"), max(sizes), table.count()
    ).toArrow()
    if not top_n.num_rows:
        return dict.fromkeys(sizes, table.limit(0))

    sampled_keys = table.sparkSession.createDataFrame(top_n)
    candidate_df, _ = BloomFilter(sampled_keys, col(_KEY)).split(
        table.withColumn(_KEY, key_hash), col(_KEY)
    )
    numbered_df = _number_rows_per_key(
        candidate_df, [], sampled_keys, top_n[_COUNT].to_numpy().max()
    )
    cutoffs = {
        size: top_n["draw"][min(size, top_n.num_rows) - 1].as_py() for size in sizes
    }
    with_ids_df = numbered_df.withColumn(SAMPLING_ID, _ticket(seed)).drop(_KEY, _REPEAT)
    largest_sample = checkpoint(
        with_ids_df.filter(sample_hash <= max(cutoffs.values()))
    )
    return {
        size: largest_sample.filter((sample_hash <= cutoff) & lit(size > 0)).drop(
            SAMPLING_ID
        )
        for size, cutoff in cutoffs.items()
    }


def exact_sample(
    table: DataFrame, keys: Sequence[str], size: int, seed: int = SEED
) -> DataFrame:
    """Draw exactly ``size`` rows uniformly without replacement, or all if there are fewer."""
    return exact_samples(table, keys, [size], seed)[size]


def training_quotas(
    class_sizes: Mapping[int, int], validation_share: float
) -> dict[int, int]:
    """Allocate training rows to classes by largest remainder; ties go to the lower label."""
    n_rows = sum(class_sizes.values())
    n_train = n_rows - math.ceil(n_rows * Fraction(str(validation_share)))
    exact_quotas = {
        label: Fraction(n_train * size, n_rows) for label, size in class_sizes.items()
    }
    quotas = {label: math.floor(quota) for label, quota in exact_quotas.items()}
    by_remainder = sorted(
        exact_quotas, key=lambda label: (quotas[label] - exact_quotas[label], label)
    )
    for label in by_remainder[: n_train - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


def stratified_split(
    entries: DataFrame, label: Column, validation_share: float = 0.2, unit: str = "row"
) -> Column:
    """Return ``train``, ``validation`` or ``unlabelled`` for rows with sampling IDs.

    Validation gets its share of the labelled rows, rounded up, and class proportions are preserved.
    """
    if not 0 < validation_share < 1:
        raise ValueError(
            f"The validation share must lie between 0 and 1, not {validation_share}"
        )
    order = RandomOrder(entries, "split", label)
    for stratum, size in order.sizes.items():
        if size == 1:
            raise DataError(
                f"Class {stratum} has only one {unit}; a stratified split needs two"
            )
    [is_train] = order.first([training_quotas(order.sizes, validation_share)])
    return (
        when(label.isNull(), "unlabelled")
        .when(is_train, "train")
        .otherwise("validation")
    )


def with_group_split(
    table: DataFrame,
    key: str,
    label: Column,
    validation_share: float = 0.2,
    seed: int = SEED,
) -> DataFrame:
    """Add a ``subset`` column that assigns all labelled rows of a key to the same split.

    Applies ``stratified_split`` to groups, using each group's maximum label as its class. That only
    differs from a row's own label in mixed-label groups, so only their rows need a join.
    """
    keyed_df = table.withColumns({_KEY: struct(column(key)), "_class": label})
    with_ids_df = keyed_df.withColumn(
        SAMPLING_ID, xxhash64(lit(seed), hash_columns(table, [key]))
    )
    class_col = col("_class")
    is_mixed = col("_is_mixed")
    min_class = F.min(class_col)
    max_class = F.max(class_col)
    groups = checkpoint(
        with_ids_df.filter(class_col.isNotNull())
        .groupBy(_KEY, SAMPLING_ID)
        .agg(max_class.alias("_class"), (min_class < max_class).alias("_is_mixed"))
    )
    mixed_groups = groups.filter(is_mixed).select(_KEY, is_mixed)
    candidate_df, single_class_df = BloomFilter(mixed_groups, col(_KEY)).split(
        with_ids_df, col(_KEY)
    )
    relabelled_df = candidate_df.join(
        mixed_groups.hint("merge"), _KEY, "left"
    ).withColumn("_class", when(is_mixed & (class_col == 0), 1).otherwise(class_col))
    subset = stratified_split(groups, class_col, validation_share, unit="group")
    rows = single_class_df.unionByName(relabelled_df.drop("_is_mixed"))
    return rows.withColumn("subset", subset).drop(_KEY, "_class", SAMPLING_ID)


def stratified_fold(entries: DataFrame, label: Column, n_folds: int = 5) -> Column:
    """Return a 1-based fold per labelled row; sizes differ by at most one, overall and by class."""
    if n_folds < 2:
        raise ValueError(f"At least two folds are needed, not {n_folds}")
    order = RandomOrder(entries, "fold", label)
    # Fold sizes match a round-robin assignment that continues from one class to the next.
    fold_ends, offset = {}, 0
    for stratum, size in order.sizes.items():
        fold_sizes = (
            len(range((fold - offset) % n_folds, size, n_folds))
            for fold in range(n_folds)
        )
        fold_ends[stratum] = list(accumulate(fold_sizes))
        offset += size
    conditions = order.first(
        [{s: fold_ends[s][fold] for s in fold_ends} for fold in range(n_folds - 1)]
    )
    return lit(n_folds) - sum(condition.cast("int") for condition in conditions)


def hash_columns(
    table: DataFrame, column_names: Sequence[str], *extra_cols: Column
) -> Column:
    """Hash the named columns, then ``extra_cols``, with null flags, as ``xxhash64`` skips nulls."""
    types = column_types(table)
    exprs = []
    for name in column_names:
        is_unhashable = any(
            type_name in types[name].simpleString() for type_name in ("map<", "variant")
        )
        exprs.append(f"CAST({quote(name)} AS STRING)" if is_unhashable else quote(name))
        exprs.append(f"{quote(name)} IS NULL")
    if not extra_cols:
        return F.expr(f"xxhash64({', '.join(exprs)})")
    return xxhash64(
        *map(F.expr, exprs), *(expr for c in extra_cols for expr in (c, c.isNull()))
    )


def _count_keys(
    table: DataFrame, key_hash: Column, output_keys: Sequence[Column]
) -> DataFrame:
    return table.groupBy(key_hash.alias(_KEY), *output_keys).agg(
        F.count("*").alias(_COUNT)
    )


def _entries(counts: DataFrame, seed: int) -> DataFrame:
    """Explode key counts into one sampling ID per row, spreading hot keys across tasks."""
    count, start = col(_COUNT), col("_first")
    extra_block_starts = explode(
        sequence(lit(HOT_KEY_ROWS), count - 1, lit(HOT_KEY_ROWS))
    )
    n_partitions = int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot_key_blocks = counts.filter(count > HOT_KEY_ROWS).withColumn(
        "_first", extra_block_starts
    )
    blocks = counts.withColumn("_first", lit(0)).unionByName(
        hot_key_blocks.repartition(n_partitions, _KEY, start)
    )
    row_numbers = explode(sequence(start, least(start + HOT_KEY_ROWS, count) - 1))
    return blocks.withColumn(_REPEAT, row_numbers).withColumn(
        SAMPLING_ID, _ticket(seed)
    )


def _number_rows_per_key(
    rows: DataFrame, output_keys: Sequence[Column], counts: DataFrame, max_count: int
) -> DataFrame:
    """Number each key's rows from 0 by content hash. Exact duplicates may harmlessly swap numbers.

    ``max_count`` is the maximum of ``counts``. A hot key's rows, even duplicates, span many tasks.
    """
    hashed_df = _with_content_hash(rows)
    row_number = _repeat(output_keys)
    if max_count <= HOT_KEY_ROWS:
        return hashed_df.withColumn(_REPEAT, row_number).drop(_CONTENT_HASH)

    hot_key_filter = BloomFilter(counts.filter(col(_COUNT) > HOT_KEY_ROWS), col(_KEY))
    skewed_df, non_skewed_df = hot_key_filter.split(hashed_df, col(_KEY))
    # The salt must stay the same across task retries.
    temp_cols = {"_group": struct(_KEY, *output_keys), "_salt": spark_partition_id()}
    salted_df = checkpoint(skewed_df.withColumns(temp_cols))
    running_counts = running_totals(
        salted_df, ["_group"], [_CONTENT_HASH, "_salt"], {"_rows": lit(1)}
    )
    numbered_df = running_counts.withColumnRenamed("_rows_before", _REPEAT).drop(
        *temp_cols, "_rows_total"
    )
    return (
        non_skewed_df.withColumn(_REPEAT, row_number)
        .unionByName(numbered_df)
        .drop(_CONTENT_HASH)
    )


def _with_content_hash(rows: DataFrame) -> DataFrame:
    if _CONTENT_HASH in rows.columns:
        return rows
    return rows.withColumn(_CONTENT_HASH, hash_columns(rows, rows.columns))


def _repeat(output_keys: Sequence[Column]) -> Column:
    return (
        F.row_number().over(
            Window.partitionBy(_KEY, *output_keys).orderBy(_CONTENT_HASH)
        )
        - 1
    )


def _ticket(seed: int) -> Column:
    return xxhash64(lit(seed), _KEY, col(_REPEAT).cast("bigint"))


def _draw(salt: str) -> Column:
    return xxhash64(lit(salt), SAMPLING_ID)
