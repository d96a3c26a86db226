"""LSH banding of MinHash signatures, with enough bands to bound the false negative rate."""

import math

import numpy as np

from widesift.llm.words import HASH_INCREMENT, mix_hash


def bands_needed(
    similarity: float, rows_per_band: int, false_negative_rate: float
) -> int:
    """Return the number of LSH bands needed to detect a pair with the given similarity.

    Such a pair collides in a given band with probability ``similarity ** rows_per_band``. With the
    returned number of bands, it is missed with probability at most ``false_negative_rate``.
    """
    if not (0 < similarity <= 1 and 0 < false_negative_rate < 1 and rows_per_band >= 1):
        raise ValueError(
            "Need 0 < similarity <= 1, 0 < miss < 1 and at least one row per band"
        )
    return (
        1
        if similarity == 1
        else math.ceil(
            math.log(false_negative_rate) / math.log1p(-(similarity**rows_per_band))
        )
    )


def band_keys(signatures: np.ndarray, rows_per_band: int) -> np.ndarray:
    """Hash each band of each signature, together with its band index, to a 64-bit key."""
    keys = (
        np.arange(signatures.shape[-1] // rows_per_band, dtype=np.uint64)
        * HASH_INCREMENT
    )
    for row in range(rows_per_band):
        keys = mix_hash(keys + signatures[..., row::rows_per_band])
    return keys.view(np.int64)
