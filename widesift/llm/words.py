"""Texts as flat, dictionary-encoded word arrays, so each distinct word is processed only once.

``bounds`` are always segment offsets into a flat array: text i spans ``bounds[i]:bounds[i + 1]``.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Increment and multipliers of the SplitMix64 generator.
HASH_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_MAX_CACHED_WORD_LENGTH = 64


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words: ``codes`` lists them in text order, as indices into ``distinct``."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, bounds: np.ndarray) -> "Words":
        """Dictionary-encode a flat array of words."""
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), bounds)

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each text's words, given one number per distinct word."""
        return segment_sums(values[self.codes], self.bounds)

    def joined(self, values: pa.Array) -> pa.Array:
        """Concatenate ``values`` over each text's words, given one byte string per distinct word."""
        return pc.binary_join(as_lists(values.take(self.codes), self.bounds), b"")


def split_on_spaces(texts: pa.Array) -> Words:
    """Split texts on Unicode whitespace, discarding the whitespace."""
    return from_lists(pc.utf8_split_whitespace(texts))


def from_lists(lists: pa.ListArray) -> Words:
    """Build ``Words`` from one list of strings per text, dropping empty strings."""
    words = lists.flatten()
    bounds = lists.offsets.to_numpy()
    is_empty = pc.binary_length(words).to_numpy() == 0
    return Words.of(
        words.filter(~is_empty),
        bounds - np.searchsorted(np.flatnonzero(is_empty), bounds),
    )


def split_at_boundaries(
    texts: pa.Array, split_table: np.ndarray, max_length: int | None = None
) -> Words:
    """Split texts between adjacent bytes a and b where ``split_table[a, b]``, keeping all bytes.

    If ``max_length`` is set, longer words are split into chunks of at most that many characters.
    """
    data, offsets = utf8_bytes(texts)
    is_start = np.zeros(len(data) + 1, bool)
    is_start[1:-1] = split_table.ravel().take(
        data[:-1].astype(np.uint16) << 8 | data[1:]
    )
    is_start[offsets] = True
    word_offsets = np.flatnonzero(is_start)
    if (
        max_length
        and (oversized := np.flatnonzero(np.diff(word_offsets) > max_length)).size
    ):
        for start, end in zip(word_offsets[oversized], word_offsets[oversized + 1]):
            is_start[start + character_starts(data[start:end])[::max_length]] = True
        word_offsets = np.flatnonzero(is_start)
    return Words.of(
        strings_from_offsets(data, word_offsets), np.searchsorted(word_offsets, offsets)
    )


def build_split_table(pieces: Iterable[bytes]) -> np.ndarray:
    """Build a ``split_at_boundaries`` table that never splits a character or vocabulary piece."""
    split_table = np.ones((256, 256), bool)
    split_table[:, 0x80:0xC0] = False
    for pair in {pair for piece in pieces for pair in zip(piece, piece[1:])}:
        split_table[pair] = False
    return split_table


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the texts' UTF-8 bytes, and their bounds."""
    texts = texts.cast(pa.string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int32)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def character_starts(data: np.ndarray) -> np.ndarray:
    """Return the byte offset of each character in UTF-8 data."""
    return np.flatnonzero(data & 0xC0 != 0x80)


def strings_from_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """View UTF-8 bytes as an array of strings delimited by ``offsets``."""
    offset_buffer = pa.py_buffer(offsets.astype(np.int32))
    return pa.StringArray.from_buffers(
        len(offsets) - 1, offset_buffer, pa.py_buffer(data)
    )


def as_lists(values: pa.Array | np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    """Wrap a flat array as one list per text."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def as_numpy(values: pa.Array) -> np.ndarray:
    """Convert any flat Arrow array to NumPy; strings become Python objects."""
    return values.to_numpy(zero_copy_only=False)


def segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the segment (text) index of each element in a flat array."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each segment of a flat array; empty segments sum to 0."""
    sums = np.zeros(len(bounds) - 1)
    is_nonempty = np.diff(bounds) > 0
    sums[is_nonempty] = np.add.reduceat(values, bounds[:-1][is_nonempty], dtype=float)
    return sums


def mix_hash(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    values = (values ^ values >> np.uint64(30)) * _MULTIPLIERS[0]
    values = (values ^ values >> np.uint64(27)) * _MULTIPLIERS[1]
    return values ^ values >> np.uint64(31)


def shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash every shingle of ``width`` words to 64 bits, and return the hashes with their bounds.

    A shorter text has one shingle of all its words, and a text without words has none.
    """
    encoded = as_numpy(words.distinct.cast(pa.binary()))
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded)
    )
    lengths = np.diff(words.bounds)
    # Zero-pad each text so that shingles never cross text boundaries.
    padded = np.insert(hashes[words.codes], np.repeat(words.bounds[1:], width), 0)
    rolling_hashes = np.zeros(max(len(padded) - width, 0), np.uint64)
    for shift in range(width):
        rolling_hashes *= HASH_INCREMENT
        rolling_hashes += padded[shift : shift + len(rolling_hashes)]
    counts = np.maximum(lengths - width + 1, np.minimum(lengths, 1))
    bounds = np.append(0, np.cumsum(counts))
    n_skipped = words.bounds[:-1] + width * np.arange(len(lengths)) - bounds[:-1]
    return (
        mix_hash(rolling_hashes[np.arange(bounds[-1]) + np.repeat(n_skipped, counts)]),
        bounds,
    )


def segment_value_counts(
    values: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct values in ascending order, their counts, and their bounds."""
    values = values.copy()
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        values[start:end].sort()
    is_run_start = np.ones(len(values) + 1, bool)
    is_run_start[1:-1] = values[1:] != values[:-1]
    is_run_start[bounds] = True
    run_offsets = np.flatnonzero(is_run_start)
    return (
        values[run_offsets[:-1]],
        np.diff(run_offsets),
        np.searchsorted(run_offsets, bounds),
    )


class WordCache:
    """Size-bounded cache of a batch function's per-word results. Only short words are cached.

    Entries are stored in Arrow arrays, which use a fifth of the memory of a dict.
    """

    def __init__(
        self, compute: Callable[[list[str]], Iterable[bytes]], limit: int = 600_000
    ):
        self._compute, self._limit = compute, limit
        self._words = pa.array([], pa.string())
        self._values = pa.array([], pa.binary())

    def __call__(self, distinct_words: pa.Array) -> pa.Array:
        """Return the value for each word, computing only the cache misses."""
        matches = pc.index_in(self._words, distinct_words)
        indices = np.full(len(distinct_words), -1)
        indices[matches.drop_null().to_numpy()] = np.flatnonzero(
            as_numpy(matches.is_valid())
        )
        new_words = distinct_words.filter(indices < 0)
        new_values = pa.array(
            list(self._compute(as_numpy(new_words).tolist())), pa.binary()
        )
        indices[indices < 0] = len(self._words) + np.arange(len(new_words))
        values = pa.concat_arrays([self._values, new_values]).take(indices)

        # Frequent words tend to appear early, so evict the newest entries when the cache is full.
        n_retained = (
            self._limit if len(self._words) <= self._limit else self._limit * 3 // 4
        )
        is_cacheable = pc.less_equal(
            pc.binary_length(new_words), _MAX_CACHED_WORD_LENGTH
        )
        self._words = pa.concat_arrays(
            [self._words[:n_retained], new_words.filter(is_cacheable)]
        )
        self._values = pa.concat_arrays(
            [self._values[:n_retained], new_values.filter(is_cacheable)]
        )
        return values
