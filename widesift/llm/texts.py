"""Apply vectorised Python functions to a text column in size-bounded Arrow batches."""

import ctypes
import os
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from widesift.errors import DataError

SLICE_BYTES = 2 << 20
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
TOKENIZER_SETTING = "TOKENIZER_DIR"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def select_id_and_text(documents: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id``, ``text`` and ``extra_cols``. Invalid UTF-8 in ``text`` becomes U+FFFD."""
    return documents.select(
        "doc_id", make_valid_utf8(text_or_empty()).alias("text"), *extra_cols
    )


def map_texts(
    table: DataFrame, work: Callable[[pa.RecordBatch], Mapping[str, Any]], added: str
) -> DataFrame:
    """Replace the ``text`` column with the columns that ``work`` returns for each batch slice.

    ``added`` is the DDL schema of the new columns. Rows are never shuffled or split: a slice holds
    about ``SLICE_BYTES`` of text, plus at most one longer text.
    """
    _use_small_batches(table.sparkSession)
    passthrough_cols = [name for name in table.columns if name != "text"]
    schema = StructType(
        [*(table.schema[name] for name in passthrough_cols), *StructType.fromDDL(added)]
    )
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_batches([batch]):
                columns = {
                    **{name: chunk[name] for name in passthrough_cols},
                    **work(chunk),
                }
                yield pa.RecordBatch.from_pydict(columns, arrow_schema)
            _release_memory()

    return table.mapInArrow(process_batches, schema)


def make_text_udf(
    work: Callable[[pa.Array], Mapping[str, Any]], schema_ddl: str
) -> Callable[[Column], Column]:
    """Wrap ``work`` in an Arrow UDF that returns a struct matching ``schema_ddl``.

    Texts are sliced as in ``map_texts``, but the other columns are never sent to Python, so they
    can be of any type.
    """
    _use_small_batches(SparkSession.active())
    return_type = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(return_type)

    @arrow_udf(return_type)
    def process_texts(texts: pa.Array) -> pa.Array:
        chunks = slice_batches([pa.RecordBatch.from_pydict({"text": texts})])
        results = [
            pa.RecordBatch.from_pydict(work(chunk["text"]), arrow_schema)
            for chunk in chunks
        ]
        _release_memory()
        return (
            pa.Table.from_batches(results, arrow_schema)
            .to_struct_array()
            .combine_chunks()
        )

    # Prevent Spark from duplicating the UDF call in every filter that reads one of its fields.
    nondeterministic_udf = process_texts.asNondeterministic()
    return lambda text: nondeterministic_udf(make_valid_utf8(coalesce(text, lit(""))))


def slice_batches(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of rows whose texts start in the same ``limit``-byte range."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy()
        slice_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
        _, starts, counts = np.unique(slice_ids, return_index=True, return_counts=True)
        yield from map(batch.slice, starts, counts)


class PerWorker:
    """Lazily builds one instance per Python worker from a small broadcast, reused across tasks."""

    def __init__(self, spark: SparkSession, factory: Callable, *arguments: Any):
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self) -> Any:
        """Return this worker's instance."""
        state = self._shared.value
        if "instance" not in state:
            state["instance"] = self._build(*state["arguments"])
        return state["instance"]


def read_tokenizer(path: str | None, default_name: str) -> bytes:
    """Read a tokenizer file from ``path``, defaulting to ``default_name`` in ``$TOKENIZER_DIR``.

    The contents are shipped with the job, so executors do not need a local copy.
    """
    if path is None:
        if TOKENIZER_SETTING not in os.environ:
            raise DataError(
                f"Pass the path of {default_name}, or set {TOKENIZER_SETTING}"
            )
        path = os.path.join(os.environ[TOKENIZER_SETTING], default_name)
    return Path(path).read_bytes()


def _use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to a few slices, unless the session already configures a size.

    With the 64 MB default, every running task holds several copies of a batch off-heap.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, 3 * SLICE_BYTES)


def _release_memory() -> None:
    """Release freed memory to the OS so that a reused worker does not stay at its peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)
