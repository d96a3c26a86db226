"""Feature vectors that are unpacked lazily from packed values.

A vector takes eight bytes per cell and is serialised cell by cell between Python and the JVM, so
large tables keep their ``PACKED`` column. The vector column derived from it stores the imputation
spec (``Filling``) as metadata, which lets a fit read the packed values instead. Columns computed
from the vector column lose this metadata and are read as ordinary vectors.
"""

import json
from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict

import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, unwrap_udt, when

from widesift.operators.cells import PACKED
from widesift.operators.preprocessing import Filling

Batches = Iterator[pa.RecordBatch]

_DENSE_VECTOR_TYPE = 1
_IMPUTATION_METADATA_KEY = "widesift_filling"
# Unpack rows about 4 MB at a time, regardless of the input batch size.
_SLICE_CELLS = 500_000


def as_array(vector: Column) -> Column:
    """Convert a vector to an array, reading dense values directly to avoid boxing each element."""
    unwrapped = unwrap_udt(vector)
    return when(unwrapped["type"] == _DENSE_VECTOR_TYPE, unwrapped["values"]).otherwise(
        vector_to_array(vector)
    )


def with_vectors(packed_df: DataFrame, imputation: Filling) -> DataFrame:
    """Add a ``features`` vector column derived from ``PACKED``, keeping the packed column."""
    metadata = {
        _IMPUTATION_METADATA_KEY: json.dumps(asdict(imputation)),
        "ml_attr": {"num_attrs": len(imputation.places)},
    }
    vectors_df = packed_df.withColumn("features", array_to_vector(imputation.array()))
    return vectors_df.withMetadata("features", metadata)


def get_imputation(df: DataFrame, features_col: str = "features") -> Filling | None:
    """Return the imputation spec that derives a vector column from ``PACKED``, or ``None``."""
    imputation_json = (
        df.schema[features_col].metadata.get(_IMPUTATION_METADATA_KEY)
        if PACKED in df.columns
        else None
    )
    return Filling(**json.loads(imputation_json)) if imputation_json else None


def first_vectors(df: DataFrame, features_col: str, n_rows: int) -> list[list[float]]:
    """Return the first ``n_rows`` vectors of a column as lists."""
    if imputation := get_imputation(df, features_col):
        packed = pa.array(
            [row[PACKED].asDict() for row in df.select(PACKED).take(n_rows)]
        )
        return imputation.lists(packed).to_pylist()
    return [values for (values,) in df.select(as_array(col(features_col))).take(n_rows)]


def map_features(
    df: DataFrame,
    features_col: str,
    extra_cols: Sequence[Column],
    func: Callable[[Batches], Batches],
    schema: str,
    n_partitions: int | None = None,
) -> DataFrame:
    """Apply ``func`` to Arrow batches of the vectors (as ``features`` arrays) and ``extra_cols``."""
    imputation = get_imputation(df, features_col)
    source_col = col(PACKED) if imputation else as_array(col(features_col))
    input_df = df.select(source_col.alias("features"), *extra_cols)

    def unpack_batches(batches: Batches) -> Batches:
        rows_per_slice = max(
            _SLICE_CELLS // len(imputation.medians), len(imputation.places)
        )
        for batch in batches:
            for chunk in (
                batch.slice(i, rows_per_slice)
                for i in range(0, len(batch), rows_per_slice)
            ):
                yield chunk.set_column(
                    0, "features", imputation.lists(chunk["features"])
                )

    def map_batches(batches: Batches) -> Batches:
        return func(unpack_batches(batches) if imputation else batches)

    return (input_df.coalesce(n_partitions) if n_partitions else input_df).mapInArrow(
        map_batches, schema
    )
