"""Sequence packing for training examples using vector bin packing.

Each sequence has three simultaneous limits: tokens, segments, and tokens that contribute to the
loss. Example chunks (pieces) are hash-partitioned into pools, and each pool is packed independently
with the dot-product heuristic (Panigrahy et al., 2011). This requires one shuffle, and the result
does not depend on the physical layout of the input.
"""

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import astuple, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    count,
    greatest,
    inline,
    lit,
    octet_length,
    pmod,
    rpad,
    shiftleft,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from widesift.llm.texts import (
    PerWorker,
    select_id_and_text,
    map_texts,
    read_tokenizer,
    text_or_empty,
)
from widesift.llm.word_tokens import ID_TYPE, TOKENIZER_FILE, WordTokenizer
from widesift.llm.words import as_numpy

POOL_PIECES = 2048
_BYTES_PER_TOKEN = 3


@dataclass(frozen=True)
class SequenceLimits:
    """Maximum number of tokens, segments and loss tokens per sequence."""

    tokens: int = 2048
    segments: int = 128
    loss_tokens: int = 2048

    def __post_init__(self):
        if min(astuple(self)) < 1:
            raise ValueError("Every limit of a sequence must be at least 1")


DEFAULT_LIMITS = SequenceLimits()


def pack_examples(
    examples: DataFrame,
    limits: SequenceLimits = DEFAULT_LIMITS,
    prompt_chars: Column | None = None,
    tokenizer_path: str | None = None,
    end_id: int = 1,
) -> DataFrame:
    """Run ``tokenize_and_split`` followed by ``place_pieces``.

    Returns one row per piece, with its token ids, sequence id and offset.
    """
    pieces = tokenize_and_split(examples, limits, prompt_chars, tokenizer_path, end_id)
    return place_pieces(pieces, estimate_pool_count(examples, limits), limits)


def tokenize_and_split(
    examples: DataFrame,
    limits: SequenceLimits = DEFAULT_LIMITS,
    prompt_chars: Column | None = None,
    tokenizer_path: str | None = None,
    end_id: int = 1,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split it only if it exceeds the sequence limits.

    Each piece has ``doc_id``, ``repeat``, ``doc_tokens``, ``start``, ``length``, ``loss_tokens``
    and ``ids`` (little-endian uint32). Its last ``loss_tokens`` tokens contribute to the loss. Only
    the prompt is masked; its length is the token count of the first ``prompt_chars`` characters
    (null means no prompt).

    A null or empty text yields only ``end_id``, and null ids pass through. Rows with the same id
    and text are all packed; ``repeat`` numbers them within a task to spread them across pools.
    """
    definition = read_tokenizer(tokenizer_path, TOKENIZER_FILE)
    tokenizer = PerWorker(examples.sparkSession, WordTokenizer, definition)
    prompt_length = lit(0) if prompt_chars is None else greatest(prompt_chars, lit(0))
    tokenized = map_texts(
        select_id_and_text(examples, prompt_length.alias("prompt_chars")),
        partial(
            _tokenize_and_split_rows,
            tokenizer,
            limits,
            np.array(end_id, ID_TYPE).tobytes(),
            Counter(),
        ),
        "repeat long, doc_tokens long, "
        "pieces array<struct<start: long, length: long, loss_tokens: long, ids: binary>>",
    )
    return tokenized.select("doc_id", "repeat", "doc_tokens", inline("pieces"))


def estimate_pool_count(
    examples: DataFrame, limits: SequenceLimits = DEFAULT_LIMITS
) -> int:
    """Estimate from the text sizes how many pools of ``POOL_PIECES`` pieces are needed."""
    n_rows, n_bytes = examples.agg(
        count("*"), F.sum(octet_length(text_or_empty()))
    ).first()
    extra_pieces = (
        (n_bytes or 0) / _BYTES_PER_TOKEN / min(limits.tokens, limits.loss_tokens)
    )
    return max(math.ceil((n_rows + extra_pieces) / POOL_PIECES), 1)


def place_pieces(
    pieces: DataFrame, n_pools: int, limits: SequenceLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to the output of ``tokenize_and_split``.

    Other columns are preserved. Offsets are contiguous from 0. Sequence ids are unique but not
    consecutive. Ties between pieces are broken by id and start.
    """
    key_columns = ["doc_id", "repeat", "doc_tokens", "start"]
    pieces = pieces.drop("sequence_id", "offset")
    schema = StructType(
        [*pieces.schema, *StructType.fromDDL("sequence_id long, offset long")]
    )

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by([(name, "ascending") for name in key_columns])
        bins, offsets = fill_bins(
            pool["length"].to_numpy(), pool["loss_tokens"].to_numpy(), limits
        )
        sequence_ids = pool["sequence_id"].to_numpy() + bins
        return pa.table([*pool.columns[:-1], sequence_ids, offsets], schema.names)

    pool_base_id = shiftleft(pmod(xxhash64(*key_columns), lit(n_pools)), 32)
    pooled = pieces.withColumn("sequence_id", pool_base_id)
    return pooled.groupBy("sequence_id").applyInArrow(pack_pool, schema)


def assemble_sequences(
    placed_pieces: DataFrame, limits: SequenceLimits = DEFAULT_LIMITS, pad_id: int = 0
) -> DataFrame:
    """Aggregate placed pieces into rows of ``sequence_id``, ``n_tokens``, ``ids`` and ``segments``.

    ``ids`` is padded to the token limit unless the token count is a power of two. ``segments``
    holds each piece's document, position and loss token count, for building attention and loss
    masks.
    """
    segment = struct("offset", "length", "loss_tokens", "doc_id", "start").alias(
        "segment"
    )
    sequences = placed_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(struct(segment, "ids"))).alias("pieces"),
    )
    n_tokens = col("n_tokens")
    padded_length = when(bit_count(n_tokens) == 1, n_tokens).otherwise(limits.tokens)
    unpadded_ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    padding = lit(np.array(pad_id, ID_TYPE).tobytes())
    ids = rpad(unpadded_ids, (padded_length * ID_TYPE.itemsize).cast("int"), padding)
    segments = col("pieces.segment").alias("segments")
    return sequences.select("sequence_id", n_tokens, ids.alias("ids"), segments)


def fill_bins(
    lengths: np.ndarray, loss_tokens: np.ndarray, limits: SequenceLimits
) -> tuple[np.ndarray, np.ndarray]:
    """Assign each piece a bin and an offset within that bin.

    Bins are filled one at a time, greedily choosing the piece that fits and whose demand vector
    has the largest dot product with the remaining capacity. Both vectors are normalized by the
    limits, and each dimension is weighted by its mean normalized demand.
    """
    capacity = np.array(astuple(limits), float)
    demands = np.stack([lengths, np.ones(len(lengths)), loss_tokens], axis=1)
    if (demands > capacity).any():
        raise ValueError("A piece exceeds the limits; cut and place with the same ones")
    weighted = np.ascontiguousarray((demands * demands.mean(axis=0) / capacity**3).T)
    pending_lengths = lengths.astype(float)
    bins, offsets = np.zeros((2, len(lengths)), np.int64)
    bin_id = 0
    remaining = capacity
    n_pending = len(lengths)
    while n_pending:
        scores = (remaining @ weighted) * (
            (pending_lengths <= remaining[0]) & (loss_tokens <= int(remaining[2]))
        )
        best = scores.argmax()
        if scores[best] and remaining[1]:
            bins[best], offsets[best], pending_lengths[best] = (
                bin_id,
                capacity[0] - remaining[0],
                np.inf,
            )
            remaining = remaining - demands[best]
            n_pending = n_pending - 1
        else:
            bin_id, remaining = bin_id + 1, capacity
    return bins, offsets


def _tokenize_and_split_rows(
    shared: PerWorker,
    limits: SequenceLimits,
    end: bytes,
    seen: Counter,
    rows: pa.RecordBatch,
) -> dict:
    tokenizer = shared.get()
    encoded = [ids + end for ids in tokenizer.encode(rows["text"])]
    lengths = rows["prompt_chars"].to_pylist()
    prompts = pa.array(
        [text[:n] for text, n in zip(as_numpy(rows["text"]), lengths)], pa.string()
    )
    repeats = []
    for key in zip(rows["doc_id"].to_pylist(), map(xxhash.xxh3_64_intdigest, encoded)):
        repeats.append(seen[key])
        seen[key] += 1
    return {
        "repeat": repeats,
        "doc_tokens": [len(ids) // ID_TYPE.itemsize for ids in encoded],
        "pieces": [
            list(_pieces(ids, len(prompt_ids) // ID_TYPE.itemsize, limits))
            for ids, prompt_ids in zip(encoded, tokenizer.encode(prompts))
        ],
    }


def _pieces(ids: bytes, prompt_tokens: int, limits: SequenceLimits) -> Iterator[tuple]:
    """Greedily split token ids into the longest pieces that fit the limits."""
    id_size = ID_TYPE.itemsize
    start, n_tokens = 0, len(ids) // id_size
    while start < n_tokens:
        masked_tokens = max(min(prompt_tokens, n_tokens - 1) - start, 0)
        length = min(
            n_tokens - start, limits.tokens, masked_tokens + limits.loss_tokens
        )
        end = start + length
        yield start, length, max(length - masked_tokens, 0), ids[
            start * id_size : end * id_size
        ]
        start = end
