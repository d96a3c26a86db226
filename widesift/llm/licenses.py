"""License notice detection: MinHash LSH over sliding windows, then exact shingle containment.

A text span matches a template if it is at most slightly longer than the template and contains most
of its shingles. Templates are grouped into scales by length. At each scale, the text is covered by
windows with 50% overlap, so every span is fully contained in one window. That window's Jaccard
similarity with the template has a known lower bound, and each scale uses enough bands to make a
false negative at that bound unlikely. Only the candidate templates retrieved by LSH are verified.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import inline

from widesift.errors import DataError
from widesift.llm.banding import band_keys, bands_needed
from widesift.llm.license_templates import TEMPLATES
from widesift.llm.texts import PerWorker, select_id_and_text, map_texts
from widesift.llm.words import mix_hash, shingles, split_on_spaces

# Every worker indexes all templates, so their total length is limited.
MAX_TEMPLATE_CHARS = 32 << 20
_PREFILTER_MASK = np.uint64((1 << 20) - 1)
_SHINGLE_BATCH_SIZE = 512


@dataclass(frozen=True)
class MatchConfig:
    """Criteria for matching a span to a template. Case and punctuation are always ignored.

    A span must contain at least a ``containment`` fraction of the template's distinct shingles
    within ``stretch`` times the template's length. ``miss`` bounds the probability that LSH fails
    to retrieve such a span.
    """

    containment: float = 0.8
    shingle_words: int = 3
    stretch: float = 1.25
    band_rows: int = 2
    miss: float = 1e-6


DEFAULT_MATCH_CONFIG = MatchConfig()


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    matching: MatchConfig = DEFAULT_MATCH_CONFIG,
) -> DataFrame:
    """Return one row per notice: ``doc_id``, ``license``, ``start``, ``end`` and ``containment``.

    ``templates`` are ``(license, text)`` pairs. Offsets are in code points, end exclusive. Among
    overlapping matches, the highest score (matched minus missing shingles) is reported, with ties
    broken by template order. Texts without a notice, including null texts, produce no rows. Null
    and duplicate ids pass through. No shuffle is required.
    """
    texts = [text for _, text in templates]
    if sum(map(len, texts)) > MAX_TEMPLATE_CHARS:
        raise DataError(
            f"The templates may total at most {MAX_TEMPLATE_CHARS} characters"
        )
    words = split_on_spaces(_normalize_texts(pa.array(texts, pa.string())))
    if (np.diff(words.bounds) < matching.shingle_words).any():
        raise DataError(f"Every template needs at least {matching.shingle_words} words")
    index = PerWorker(
        documents.sparkSession, partial(LicenseIndex, matching), list(templates)
    )
    scanned = map_texts(
        select_id_and_text(documents),
        lambda rows: {"notices": index.get().scan(rows["text"])},
        "notices array<struct<license: string, start: long, end: long, containment: double>>",
    )
    return scanned.select("doc_id", inline("notices"))


@dataclass(frozen=True)
class Template:
    """A template's distinct shingles, minimum match count and maximum span length."""

    number: int
    license: str
    shingles: np.ndarray
    needed: int
    reach: int


class ScaleIndex:
    """LSH index of the templates whose spans are at most ``stride`` shingles long."""

    def __init__(
        self, stride: int, templates: Sequence[Template], matching: MatchConfig
    ):
        self.stride = stride
        self._templates = templates
        self._rows = matching.band_rows
        self.least_similarity = min(
            t.needed / (2 * stride + len(t.shingles) - t.needed) for t in templates
        )
        self.bands = bands_needed(self.least_similarity, self._rows, matching.miss)
        self._seeds = mix_hash(
            np.arange(1, self.bands * self._rows + 1, dtype=np.uint64)
        )
        self._vocabulary = {
            shingle for t in templates for shingle in t.shingles.tolist()
        }
        self._fewest = min(t.needed for t in templates)
        keys = np.concatenate([self._band_keys(t.shingles) for t in templates])
        order = np.argsort(keys)
        self._keys, self._holders = keys[order], (order // self.bands).tolist()

    def matches(self, text_hashes: np.ndarray, positions: list[int]) -> Iterator[tuple]:
        """Yield the template, matched shingle count, and first and last position of each match.

        Windows with too few shingles from the template vocabulary cannot match, so their MinHash
        signatures are not computed.
        """
        windows = defaultdict(list)
        for position, shingle in zip(positions, text_hashes[positions].tolist()):
            if shingle in self._vocabulary:
                start = position - position % self.stride
                windows[start].append((position, shingle))
                if start - self.stride in windows:
                    windows[start - self.stride].append((position, shingle))
        for start, window_hits in windows.items():
            if len(window_hits) >= self._fewest:
                for template in self.retrieve(
                    text_hashes[start : start + 2 * self.stride]
                ):
                    yield from _verify_spans(template, window_hits, start + self.stride)

    def retrieve(self, window: np.ndarray) -> list[Template]:
        """Return the candidate templates that share at least one LSH band with the window."""
        keys = self._band_keys(window)
        starts = self._keys.searchsorted(keys)
        ends = self._keys.searchsorted(keys, "right")
        ranges = zip(starts[starts < ends].tolist(), ends[starts < ends].tolist())
        template_indices = set().union(
            *(self._holders[start:end] for start, end in ranges)
        )
        return [self._templates[index] for index in template_indices]

    def _band_keys(self, hashes: np.ndarray) -> np.ndarray:
        batches = np.split(
            hashes, range(_SHINGLE_BATCH_SIZE, len(hashes), _SHINGLE_BATCH_SIZE)
        )
        minima = [
            mix_hash(batch[:, None] ^ self._seeds).min(axis=0) for batch in batches
        ]
        return band_keys(np.min(minima, axis=0), self._rows)


class LicenseIndex:
    """Index of all templates, grouped by maximum span length rounded up to a power of two."""

    def __init__(self, matching: MatchConfig, templates: Sequence[tuple[str, str]]):
        self._width = matching.shingle_words
        texts = pa.array([text for _, text in templates], pa.string())
        hashes, bounds = shingles(split_on_spaces(_normalize_texts(texts)), self._width)
        self._screen = np.zeros(int(_PREFILTER_MASK) + 1, bool)
        self._screen[hashes & _PREFILTER_MASK] = True
        by_stride = defaultdict(list)
        for index, (name, _) in enumerate(templates):
            template_hashes = hashes[bounds[index] : bounds[index + 1]]
            distinct = np.unique(template_hashes)
            max_span = int(len(template_hashes) * matching.stretch)
            min_matched = math.ceil(round(matching.containment * len(distinct), 9))
            stride = 1 << (max_span - 1).bit_length()
            by_stride[stride].append(
                Template(index, name, distinct, min_matched, max_span)
            )
        self.scales = [
            ScaleIndex(stride, members, matching)
            for stride, members in by_stride.items()
        ]

    def scan(self, texts: pa.Array) -> list[list[tuple]]:
        """Return the license notices found in each text."""
        normalized = _normalize_texts(texts)
        hashes, bounds = shingles(split_on_spaces(normalized), self._width)
        candidates = np.flatnonzero(
            self._screen[(hashes & _PREFILTER_MASK).view(np.int64)]
        )
        offsets = np.searchsorted(candidates, bounds)
        notices = [[] for _ in range(len(texts))]
        for row in np.flatnonzero(np.diff(offsets)):
            text_hashes = hashes[bounds[row] : bounds[row + 1]]
            positions = (
                candidates[offsets[row] : offsets[row + 1]] - bounds[row]
            ).tolist()
            if matches := [
                m
                for scale in self.scales
                for m in scale.matches(text_hashes, positions)
            ]:
                notices[row] = list(self._best(matches, normalized[row].as_py()))
        return notices

    def _best(self, matches: list[tuple], normalized_text: str) -> Iterator[tuple]:
        def sort_key(match: tuple) -> tuple:
            template, n_matched, first, _ = match
            return len(template.shingles) - 2 * n_matched, template.number, first

        word_spans = [word.span() for word in re.finditer("[^ ]+", normalized_text)]
        is_covered = np.zeros(len(word_spans), bool)
        for template, n_matched, first, last in sorted(matches, key=sort_key):
            word_slice = slice(first, last + self._width)
            if not is_covered[word_slice].any():
                is_covered[word_slice] = True
                start = word_spans[first][0]
                end = word_spans[word_slice.stop - 1][1]
                yield template.license, start, end, n_matched / len(template.shingles)


def _verify_spans(
    template: Template, window_hits: list[tuple[int, int]], midpoint: int
) -> Iterator[tuple]:
    """Verify the spans that start in a window's first half; the next window covers the rest."""
    template_shingles = set(template.shingles.tolist())
    hits = [hit for hit in window_hits if hit[1] in template_shingles]
    shingle_counts, end = defaultdict(int), 0
    for first, shingle in hits:
        if first >= midpoint:
            break
        while end < len(hits) and hits[end][0] < first + template.reach:
            shingle_counts[hits[end][1]] += 1
            end += 1
        if len(shingle_counts) >= template.needed:
            yield template, len(shingle_counts), first, hits[end - 1][0]
        shingle_counts[shingle] -= 1
        if not shingle_counts[shingle]:
            del shingle_counts[shingle]


def _normalize_texts(texts: pa.Array) -> pa.Array:
    """Lowercase texts and replace non-alphanumeric characters with spaces, preserving offsets."""
    return pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pN ]", " ")
