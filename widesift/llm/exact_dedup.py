"""Exact deduplication using composable polynomial fingerprints, verified byte for byte.

Two texts are duplicates if they are identical after removing ASCII whitespace. The fingerprint of
a byte string b is its length together with sum(b[i] * BASE**i) modulo each of two primes. The hash
is composable: h(x + y) = h(x) + BASE**len(x) * h(y). A large document can therefore be hashed in
chunks across many tasks, with the same result even if whitespace shifts the chunk boundaries.
"""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    explode,
    greatest,
    length,
    lit,
    octet_length,
    replace,
    sequence,
    sort_array,
    struct,
    substring,
)

from widesift.llm.groups import with_group_totals
from widesift.llm.row_keys import fetch_texts, apply_dedup_decisions, row_key
from widesift.llm.texts import PerWorker, map_texts, text_or_empty
from widesift.sources.workspace import checkpoint

WHITE_SPACE = " \t\n\v\f\r"
CHUNK_BYTES = 1 << 16
# The two largest primes below 2**31, so that a product of residues fits a signed 64-bit integer.
PRIMES = (2_147_483_647, 2_147_483_629)
BASE = 1_000_000_007

_ROW_COLUMNS = ("row_key", "n_chars", "carried")
# ``shifts`` holds BASE**size modulo each prime, the multiplier for the hash of appended bytes.
_HASH_SCHEMA = "size long, residues array<long>, shifts array<long>"


def remove_whitespace(text: Column) -> Column:
    """Remove ASCII whitespace, which is ignored when comparing texts."""
    return reduce(lambda acc, char: replace(acc, lit(char)), WHITE_SPACE, text)


def exact_duplicates(
    documents: DataFrame,
    carry: Mapping[str, Column] | None = None,
    chunk_bytes: int = CHUNK_BYTES,
    primes: Sequence[int] = PRIMES,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``carry`` columns for each row.

    Each duplicate group keeps the text with the most code points, breaking ties by smallest id,
    nulls last. Null, empty and blank texts are all equal. Rows with the same id and text are
    counted separately and get the same result. ``carry`` specifies small columns to pass through,
    which avoids a join. ``chunk_bytes`` and ``primes`` affect performance but never the result.
    """
    flagged_df = _flag_duplicates(documents, carry, chunk_bytes, primes)
    return flagged_df.select(
        "row_key.doc_id", "keep_id", "group_size", "kept", "carried.*"
    )


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Keep exactly one row per ``exact_duplicates`` group, preserving all columns."""
    return apply_dedup_decisions(
        documents, _flag_duplicates(documents, None, CHUNK_BYTES, PRIMES)
    )


def compute_fingerprints(
    documents: DataFrame,
    carry: Mapping[str, Column] | None = None,
    chunk_bytes: int = CHUNK_BYTES,
    primes: Sequence[int] = PRIMES,
) -> DataFrame:
    """Return ``row_key``, ``n_chars``, ``carried`` and ``fingerprint`` for each row.

    A fingerprint is an array of the size followed by the residues. Texts that fit in one chunk are
    hashed without a shuffle; only the chunks of longer texts are rebalanced across partitions.
    """
    texts_df = documents.select(
        row_key().alias("row_key"),
        length(text_or_empty()).alias("n_chars"),
        struct(*(value.alias(name) for name, value in (carry or {}).items())).alias(
            "carried"
        ),
        text_or_empty().cast("binary").alias("text"),
    )
    powers = PerWorker(documents.sparkSession, _modular_powers, chunk_bytes, primes)
    hash_chunks = partial(
        map_texts, work=partial(_hash_chunks, powers, primes), added=_HASH_SCHEMA
    )
    is_short = octet_length("text") <= chunk_bytes
    chunks_df = _split_into_chunks(texts_df.filter(~is_short), chunk_bytes).hint(
        "rebalance"
    )
    hashed_df = hash_chunks(texts_df.filter(is_short)).unionByName(
        _combine_chunk_hashes(hash_chunks(chunks_df), primes)
    )
    fingerprint = concat(array("size"), "residues").alias("fingerprint")
    return hashed_df.select(*_ROW_COLUMNS, fingerprint)


def _flag_duplicates(
    documents: DataFrame,
    carry: Mapping[str, Column] | None,
    chunk_bytes: int,
    primes: Sequence[int],
) -> DataFrame:
    fingerprints_df = checkpoint(
        compute_fingerprints(documents, carry, chunk_bytes, primes)
    )
    groups_df = checkpoint(_select_representatives(fingerprints_df, ["fingerprint"]))
    candidates_df = (
        groups_df.filter(col("group_size") > 1)
        .select("row_key", "fingerprint")
        .distinct()
    )
    variants_df = _resolve_hash_collisions(
        fetch_texts(documents, candidates_df), chunk_bytes
    )
    if variants_df is None:
        return groups_df
    resolved_df = fingerprints_df.join(variants_df, "row_key", "left").withColumn(
        "variant", struct("variant")
    )
    return _select_representatives(resolved_df, ["fingerprint", "variant"])


def _select_representatives(
    fingerprints_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    best_key = F.min(struct(-col("n_chars"), "row_key"))["row_key"]
    return with_group_totals(
        fingerprints_df, group_cols, "row_key", group_size=F.count("*"), best=best_key
    ).select(
        *_ROW_COLUMNS,
        "fingerprint",
        col("best.doc_id").alias("keep_id"),
        "group_size",
        (col("row_key") == col("best")).alias("kept"),
    )


def _resolve_hash_collisions(
    candidates_df: DataFrame, chunk_bytes: int
) -> DataFrame | None:
    """Compare texts with the same fingerprint chunk by chunk; return ``None`` if none differ.

    Chunks are deduplicated by a map-side aggregation on their bytes, so each task shuffles one copy
    of a chunk regardless of group size. If a group has multiple versions of a chunk, its rows get a
    ``variant`` listing the versions they contain, each identified by its smallest row key.
    """
    normalized_df = candidates_df.withColumn(
        "text", remove_whitespace(col("text")).cast("binary")
    )
    chunks_df = _split_into_chunks(normalized_df, chunk_bytes)
    chunk_keys = ["fingerprint", "position"]
    version_counts_df = (
        chunks_df.select(*chunk_keys, "text").distinct().groupBy(*chunk_keys).count()
    )
    collisions_df = checkpoint(version_counts_df.filter(col("count") > 1))
    if not collisions_df.count():
        return None
    mismatched_df = chunks_df.join(collisions_df, chunk_keys, "left_semi")
    versioned_df = with_group_totals(
        mismatched_df, [*chunk_keys, "text"], "row_key", first=F.min("row_key")
    )
    chunk_versions = sort_array(collect_list(struct("position", "first")))
    return versioned_df.groupBy("row_key").agg(chunk_versions.alias("variant"))


def _split_into_chunks(texts_df: DataFrame, chunk_bytes: int) -> DataFrame:
    """Split the binary ``text`` column into one row per chunk, with a 1-based byte ``position``."""
    last_position = greatest(octet_length("text"), lit(1))
    exploded_df = texts_df.withColumn(
        "position", explode(sequence(lit(1), last_position, lit(chunk_bytes)))
    )
    return exploded_df.withColumn(
        "text", substring("text", col("position"), chunk_bytes)
    )


def _modular_powers(count: int, primes: Sequence[int]) -> np.ndarray:
    """Return ``BASE**i`` modulo each prime, for i from 0 to at least ``count``."""
    moduli = np.array(primes)[:, None]
    powers = np.ones_like(moduli)
    while powers.shape[1] <= count:
        powers = np.hstack([powers, powers * (powers[:, -1:] * BASE % moduli) % moduli])
    return powers


def _hash_chunks(
    shared_powers: PerWorker, primes: Sequence[int], rows: pa.RecordBatch
) -> dict:
    powers = shared_powers.get()
    whitespace = WHITE_SPACE.encode()
    chunks = [chunk.translate(None, whitespace) for chunk in rows["text"].to_pylist()]
    sums = [
        powers[:, : len(chunk)] @ np.frombuffer(chunk, np.uint8) for chunk in chunks
    ]
    sizes = list(map(len, chunks))
    return {
        "size": sizes,
        "residues": (np.array(sums) % primes).tolist(),
        "shifts": powers[:, sizes].T.tolist(),
    }


def _combine_chunk_hashes(
    chunk_hashes_df: DataFrame, primes: Sequence[int]
) -> DataFrame:
    """Combine each document's chunk hashes, in position order, into a single hash."""

    def merge_hashes(left: Column, right: Column) -> Column:
        indexed_primes = list(enumerate(primes))
        residues = [
            (left.residues[i] + left.shifts[i] * right.residues[i]) % p
            for i, p in indexed_primes
        ]
        shifts = [left.shifts[i] * right.shifts[i] % p for i, p in indexed_primes]
        return make_hash_struct(
            left.size + right.size, array(*residues), array(*shifts)
        )

    def make_hash_struct(*fields: Column) -> Column:
        return struct(*fields).cast(f"struct<{_HASH_SCHEMA}>")

    empty_hash = make_hash_struct(
        lit(0), lit([0] * len(primes)), lit([1] * len(primes))
    )
    sorted_hashes = sort_array(
        collect_set(struct("position", "size", "residues", "shifts"))
    )
    return (
        chunk_hashes_df.groupBy(*_ROW_COLUMNS)
        .agg(
            aggregate(sorted_hashes, empty_hash, merge_hashes).alias("whole"),
            count_if(col("position") == 1).alias("repeats"),
        )
        .withColumn("repeat", explode(sequence(lit(1), "repeats")))
        .select(*_ROW_COLUMNS, "whole.*")
    )
