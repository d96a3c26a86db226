"""Join keys for matching results computed on narrow tables back to their source documents.

A ``row_key`` combines a document's id with a hash of its text, to distinguish rows with null or
duplicate ids. Keys sort by id, nulls last.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, xxhash64

from widesift.functions.columns import unique_column_name
from widesift.llm.texts import text_or_empty
from widesift.operators.key_filter import BloomFilter
from widesift.sources.workspace import checkpoint


def row_key() -> Column:
    """Compute the key from ``doc_id`` and ``text``."""
    is_null_id = col("doc_id").isNull().alias("unnamed")
    return struct(is_null_id, "doc_id", xxhash64(text_or_empty()).alias("text_hash"))


def fetch_texts(documents: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Join ``text`` onto distinct ``row_key`` values, using a Bloom filter to reduce the shuffle."""
    candidates, _ = BloomFilter(keys_df, col("row_key")).split(documents, row_key())
    texts = candidates.select(row_key().alias("row_key"), text_or_empty().alias("text"))
    return texts.dropDuplicates(["row_key"]).join(
        keys_df.hint("shuffle_hash"), "row_key"
    )


def apply_dedup_decisions(documents: DataFrame, decisions: DataFrame) -> DataFrame:
    """Deduplicate using ``(row_key, group_size, kept)`` decisions, leaving one row per kept key.

    Most documents have no duplicates and bypass the shuffle.
    """
    duplicates = checkpoint(
        decisions.filter(col("group_size") > 1).select("row_key", "kept")
    )
    candidates, singletons = BloomFilter(duplicates, col("row_key")).split(
        documents, row_key()
    )
    join_key = unique_column_name(documents, "row_key")
    drop_keys = (
        duplicates.filter(~col("kept"))
        .select(col("row_key").alias(join_key))
        .distinct()
    )
    deduped = candidates.withColumn(join_key, row_key()).dropDuplicates([join_key])
    return singletons.unionByName(
        deduped.join(drop_keys.hint("shuffle_hash"), join_key, "left_anti").drop(
            join_key
        )
    )
