"""Text quality features for any language with space-delimited words."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from widesift.llm.words import (
    Words,
    as_numpy,
    segment_value_counts,
    from_lists,
    segment_sums,
    shingles,
    split_on_spaces,
    utf8_bytes,
)

FEATURES = (
    "log_words",
    "brevity",
    "log_word_length",
    "log_line_words",
    "short_words",
    "capital_words",
    "letterless_words",
    "sentence_ends",
    "symbols",
    "digits",
    "doubled_words",
    "word_concentration",
    "repeated_trigrams",
    "repeated_lines",
    "unfinished_lines",
)

_SHORT_TEXT_WORDS = 25
_SYMBOLS = "".join(char for char in string.punctuation if char not in ".,;:?'\"()-")
_SENTENCE_ENDS = ".!?"


def extract_quality_features(texts: pa.Array) -> np.ndarray:
    """Return a row of ``FEATURES`` per text.

    All but the first four are ratios, square-root transformed to spread out small values.
    The ratios are 0 for a text with no words.
    """
    words = split_on_spaces(texts)
    lines = from_lists(pc.split_pattern(texts, "\n"))
    n_words = np.diff(words.bounds)
    n_lines = np.diff(lines.bounds)
    lengths = as_numpy(pc.utf8_length(words.distinct))
    n_chars = words.totals(lengths)
    trigrams, trigram_bounds = shingles(words, 3)
    _, counts, count_bounds = segment_value_counts(words.codes, words.bounds)
    equals_next = np.append(words.codes[1:] == words.codes[:-1], False)[
        : len(words.codes)
    ]
    equals_next[words.bounds[1:][n_words > 0] - 1] = False
    is_uppercase = as_numpy(pc.utf8_is_upper(words.distinct))
    is_non_alpha = _count(words, string.punctuation + string.digits) == lengths

    def sqrt_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        return np.sqrt(numerator / np.maximum(denominator, 1))

    features = {
        "log_words": np.log1p(n_words),
        "brevity": np.exp(-n_words / _SHORT_TEXT_WORDS),
        "log_word_length": np.log1p(n_chars / np.maximum(n_words, 1)),
        "log_line_words": np.log1p(n_words / np.maximum(n_lines, 1)),
        "short_words": sqrt_ratio(
            words.totals((lengths <= 3) & ~is_non_alpha), n_words
        ),
        "capital_words": sqrt_ratio(words.totals(is_uppercase), n_words),
        "letterless_words": sqrt_ratio(words.totals(is_non_alpha), n_words),
        "sentence_ends": sqrt_ratio(words.totals(_ends_sentence(words)), n_words),
        "symbols": sqrt_ratio(words.totals(_count(words, _SYMBOLS)), n_chars),
        "digits": sqrt_ratio(words.totals(_count(words, string.digits)), n_chars),
        "doubled_words": sqrt_ratio(segment_sums(equals_next, words.bounds), n_words),
        "word_concentration": sqrt_ratio(
            segment_sums(counts * (counts - 1), count_bounds), n_words**2.0
        ),
        "repeated_trigrams": sqrt_ratio(
            _count_duplicates(trigrams, trigram_bounds), n_words
        ),
        "repeated_lines": sqrt_ratio(
            _count_duplicates(lines.codes, lines.bounds), n_lines
        ),
        "unfinished_lines": sqrt_ratio(lines.totals(~_ends_sentence(lines)), n_lines),
    }
    return np.stack([features[name] for name in FEATURES], axis=1)


def _count(words: Words, characters: str) -> np.ndarray:
    """Count occurrences of the given ASCII characters in each distinct word."""
    data, bounds = utf8_bytes(words.distinct)
    return segment_sums(
        np.isin(np.arange(256), list(characters.encode())).take(data), bounds
    )


def _ends_sentence(words: Words) -> np.ndarray:
    data, bounds = utf8_bytes(words.distinct)
    return np.isin(data[bounds[1:] - 1], list(_SENTENCE_ENDS.encode()))


def _count_duplicates(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Count duplicate values in each text, excluding first occurrences."""
    return np.diff(bounds) - np.diff(segment_value_counts(values, bounds)[2])
