"""Feature preprocessing: parse raw columns, drop empty features and impute with medians."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    count_if,
    expr,
    size,
    zip_with,
)

from widesift.functions.arrow_numbers import to_list_array, buffer_batches, unpack_rows
from widesift.functions.columns import column, quote, require_columns
from widesift.functions.numbers import (
    double_array,
    finite,
    is_finite,
    parse_columns_to_array,
)
from widesift.operators.cells import (
    PACKED,
    reindex_by_column,
    unpivot_numeric,
    numeric_value_counts,
)
from widesift.operators.describe import quantile
from widesift.sources.storage import join
from widesift.sources.tables import create_local_df, write_table

PREPROCESSOR_NAME = "data_preprocessor"

_SAVED_SCHEMA = "position int, feature string, median double"


@dataclass(frozen=True)
class FeatureStats:
    """Per-feature statistics used for preprocessing."""

    name: str
    n_rows: int
    non_null: int
    n_numbers: int
    median: float | None


def compute_feature_stats(df: DataFrame, features: Sequence[str]) -> list[FeatureStats]:
    """Compute counts and exact medians in one scan, collecting one row per feature."""
    return feature_stats_from_counts(numeric_value_counts(df, features), features)


def feature_stats_from_counts(
    counts_df: DataFrame, features: Sequence[str]
) -> list[FeatureStats]:
    """Like ``compute_feature_stats``, but from precomputed ``numeric_value_counts``."""
    group_cols = ["column_name", "is_present"]
    stats_df = (
        quantile(counts_df, group_cols, 0.5)
        .groupBy("column_name")
        .agg(
            F.sum("n_rows"),
            expr("sum(IF(is_present, n_rows, 0))"),
            F.sum("n"),
            F.max("quantile"),
        )
    )
    stats_by_name = {row.column_name: FeatureStats(*row) for row in stats_df.collect()}
    return [
        stats_by_name.get(name, FeatureStats(name, 0, 0, 0, None)) for name in features
    ]


def preparation_counts(spark: SparkSession, stats: Sequence[FeatureStats]) -> DataFrame:
    """Count the features and missing values remaining after each preprocessing stage."""
    retained = [feature for feature in stats if feature.n_numbers]
    n_removed = len(stats) - len(retained)
    stages = [
        ("raw", len(stats), 0, sum(f.n_rows - f.non_null for f in stats)),
        ("parsed", len(stats), 0, sum(f.n_rows - f.n_numbers for f in stats)),
        (
            "cleaned",
            len(retained),
            n_removed,
            sum(f.n_rows - f.n_numbers for f in retained),
        ),
        ("imputed", len(retained), n_removed, 0),
    ]
    return create_local_df(
        spark, stages, "stage string, n_kept int, n_removed int, n_missing bigint"
    )


def feature_status(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Classify each feature as ``kept``, ``empty`` or ``no_numbers``."""
    counts_df = (
        unpivot_numeric(df, features)
        .groupBy("column_name")
        .agg(
            count("value").alias("n_numbers"), count_if("is_present").alias("non_null")
        )
    )
    return reindex_by_column(
        counts_df, features, zero=["n_numbers", "non_null"]
    ).selectExpr(
        "column_name AS feature",
        "n_numbers",
        "CASE WHEN n_numbers > 0 THEN 'kept' WHEN non_null = 0 THEN 'empty'"
        " ELSE 'no_numbers' END AS status",
    )


def assemble_features(df: DataFrame, features: Sequence[str]) -> Column:
    """Assemble the parsed features into one array, with null for missing or non-finite values."""
    return F.transform(parse_columns_to_array(df, features), finite)


def unpack_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Replace the ``features`` array with one named column per element."""
    passthrough_cols = [quote(name) for name in df.columns if name != "features"]
    feature_exprs = (
        f"features[{index}] AS {quote(name)}" for index, name in enumerate(features)
    )
    return df.selectExpr(*passthrough_cols, *feature_exprs)


def compute_imputation_effect(summary_df: DataFrame) -> DataFrame:
    """Compare mean and standard deviation before and after imputation, from ``describe`` output.

    The imputed values form one extra group with zero variance, so no second scan is needed.
    """
    return (
        summary_df.filter("n > 0")
        .selectExpr(
            "*",
            "n_rows - n AS n_filled",
            "median - mean AS gap",
            "coalesce(std * std, 0) * (n - 1) AS scatter",
        )
        .selectExpr(
            "column_name AS feature",
            "median AS fill_value",
            "n_filled",
            "mean AS mean_before",
            "std AS std_before",
            "mean + gap * n_filled / n_rows AS mean_after",
            "IF(n_filled = 0, std,"
            " sqrt((scatter + gap * gap * n * n_filled / n_rows) / (n_rows - 1))) AS std_after",
        )
    )


@dataclass(frozen=True)
class Preprocessor:
    """The retained features, in order, with the medians used to impute their missing values.

    It handles parsing, feature selection and imputation, so a saved copy works on raw rows.
    """

    medians: Mapping[str, float]

    @property
    def features(self) -> list[str]:
        """The retained feature names, in output array order."""
        return list(self.medians)

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> "Preprocessor":
        """Fit medians, retaining the features that have at least one numeric value."""
        return cls.from_facts(compute_feature_stats(df, features))

    @classmethod
    def from_facts(cls, stats: Iterable[FeatureStats]) -> "Preprocessor":
        """Build a preprocessor from precomputed feature statistics."""
        return cls(
            {feature.name: feature.median for feature in stats if feature.n_numbers}
        )

    @classmethod
    def load(cls, spark: SparkSession, directory: str) -> "Preprocessor":
        """Load a preprocessor written to ``directory`` by ``save``."""
        rows = (
            spark.read.schema(_SAVED_SCHEMA)
            .parquet(join(directory, PREPROCESSOR_NAME))
            .collect()
        )
        return cls({feature: median for _, feature, median in sorted(rows)})

    def save(self, spark: SparkSession, directory: str) -> DataFrame:
        """Write the ``data_preprocessor`` table to ``directory`` and return it as read back."""
        rows = [
            (position, *item)
            for position, item in enumerate(self.medians.items(), start=1)
        ]
        medians_df = create_local_df(spark, rows, _SAVED_SCHEMA).coalesce(1)
        return write_table(medians_df, directory, PREPROCESSOR_NAME)

    def restrict(self, features: Iterable[str]) -> "Preprocessor":
        """Return a preprocessor limited to ``features``, preserving the existing order."""
        selected = set(features)
        return Preprocessor(
            {name: m for name, m in self.medians.items() if name in selected}
        )

    def filled(self, df: DataFrame) -> Column:
        """Return the imputed feature array for each raw row."""
        return self._fill(self._parse(df))

    def transform(self, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Select ``keep``, the imputed ``features`` array and ``n_filled``. Supports streaming."""
        passthrough_cols = [column(name) for name in keep]
        values = col("_parsed")
        n_finite = size(F.filter(values, is_finite))
        return df.select(*passthrough_cols, self._parse(df).alias("_parsed")).select(
            *passthrough_cols,
            self._fill(values).alias("features"),
            (len(self.medians) - n_finite).alias("n_filled"),
        )

    def filling(self, columns: Sequence[str]) -> "Filling":
        """Build an imputer for the rows of a ``ParsedTable`` with the given ``columns``."""
        indices = [columns.index(feature) for feature in self.features]
        return Filling(indices, [float(self.medians.get(name, 0)) for name in columns])

    def _parse(self, df: DataFrame) -> Column:
        require_columns(df, self.features, "saved features")
        return parse_columns_to_array(df, self.features)

    def _fill(self, values: Column) -> Column:
        medians = double_array(self.medians.values())
        return zip_with(
            values, medians, lambda value, median: coalesce(finite(value), median)
        )


@dataclass(frozen=True)
class Filling:
    """Imputes packed rows with per-column ``medians``, then selects the indices in ``places``."""

    places: Sequence[int]
    medians: Sequence[float]

    def lists(self, packed: pa.StructArray) -> pa.ListArray:
        """Return the imputed feature arrays for a batch."""
        matrix = unpack_rows(packed, len(self.medians), np.array(self.medians, float))
        return to_list_array(matrix.take(self.places, axis=1))

    def array(self) -> Column:
        """Like ``Preprocessor.filled``, but reads parsed values from the ``PACKED`` column."""

        @arrow_udf("array<double>")
        def fill(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            yield from map(self.lists, buffer_batches(batches))

        return fill(col(PACKED))
