"""Tokenise texts and build the CRF feature graph used for PII tagging.

Features describe a token's shape and context, never the word itself, so the model generalises to
unseen names and stores no PII.
"""

import math
from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from widesift.llm.pii_patterns import Span, is_card
from widesift.llm.skip_chain import Graph
from widesift.llm.words import (
    Words,
    as_numpy,
    character_starts,
    segment_ids,
    strings_from_offsets,
)

# Keywords that typically precede PII in English, German, French and Spanish.
CONTEXT_KEYWORDS = {
    "title": "mr mrs ms mx dr prof herr frau mme mlle monsieur madame sr sra señor señora",
    "greeting": "dear hello hi hallo liebe lieber bonjour cher chère hola querido querida",
    "closing": "regards sincerely grüße cordialement saludos atentamente",
    "naming": "name surname author signed patient attn vorname nachname nom prénom nombre apellido",
    "credential": "token password passwd secret api_key apikey access_token passwort contraseña",
    "dial": "tel phone telephone mobile fax call telefon téléphone teléfono",
}
COPULAS = "is ist est es"
# Access key prefixes of some widely used services.
KEY_PREFIXES = ("AKIA", "ASIA", "AIza", "ghp_", "sk_live_")
# Tokens matched by their literal text; each space-separated string defines one class.
_PUNCTUATION_CLASSES = (
    COPULAS,
    ". ! ?",
    ", ;",
    ': = :" =" ": ":" =\' \':',
    "\" '",
    "-",
    "(",
    ")",
    "<",
    "/",
)

_SPACE, _WORD, _SIGN = range(3)
_NOTHING, _LOWER, _TITLE, _UPPER, _DIGITS, _LETTERS, _MIXED, _KEY_LIKE, _SIGNS = range(
    9
)
_PLAIN, _MATCHED, _MAILBOX = range(3)
_LENGTH_BIN_EDGES = (2, 3, 4, 5, 8, 12, 20)
_MENTION_BIN_EDGES = (2, 3, 5, 9)
_CONTEXT_WINDOW = 8

_CASES = _SIGNS + 1
_SIZES = len(_LENGTH_BIN_EDGES) + 1
_CUE_KINDS = len(CONTEXT_KEYWORDS) + 1
_SHAPES = _CASES * _SIZES
_MARK_KINDS = _CASES + len(_PUNCTUATION_CLASSES)
# Cardinality of each attribute in each feature cross, in the same order as in ``Tokens.graph``.
_FEATURE_SHAPES = (
    (_SHAPES, 3, _CUE_KINDS),
    (_CASES, len(_MENTION_BIN_EDGES) + 2, _CUE_KINDS),
    (_CASES, _CUE_KINDS, _CONTEXT_WINDOW + 1, _MARK_KINDS),
    (_MARK_KINDS, _MARK_KINDS, 3),
    (_MARK_KINDS, _MARK_KINDS, 3),
    (_SHAPES, _SIZES + 1, _SIZES + 1),
)
N_FEATURES = sum(map(math.prod, _FEATURE_SHAPES))


class Tokens:
    """A batch of texts tokenised into runs of word characters and runs of punctuation or symbols."""

    def __init__(self, texts: Sequence[str]):
        self._texts = texts
        self._offsets = np.cumsum([0, *(len(text) + 1 for text in texts)])
        joined = "\n".join([*texts, ""])
        code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        classes = _character_classes(code_points.max()).take(code_points)
        run_starts = np.flatnonzero(np.diff(classes, prepend=np.uint8(_SPACE)) != 0)
        token_runs = np.flatnonzero(classes[run_starts] != _SPACE)
        self._starts = run_starts[token_runs]
        self._ends = run_starts[token_runs + 1]
        self._is_sign = classes[self._starts] == _SIGN
        self._gaps = (classes[self._ends] == _SPACE).astype(np.uint8) + (
            code_points[self._ends] == 10
        )

        data = np.frombuffer(joined.encode(), np.uint8)
        byte_offsets = character_starts(data)[run_starts]
        tokens = strings_from_offsets(data, np.append(byte_offsets, len(data))).take(
            token_runs
        )
        self._words = Words.of(tokens, np.searchsorted(self._starts, self._offsets))
        self._rows = segment_ids(self._words.bounds)

    def paint(self, spans: Iterable[Iterable[tuple[int, int, int]]]) -> np.ndarray:
        """Assign the value of each text's ``(value, start, end)`` spans to overlapping tokens."""
        values = np.zeros(len(self._starts), np.uint8)
        for offset, text_spans in zip(self._offsets, spans):
            for value, start, end in text_spans:
                first_token = self._ends.searchsorted(offset + start, "right")
                values[first_token : self._starts.searchsorted(offset + end)] = value
        return values

    def runs(self, values: np.ndarray) -> Iterable[tuple[int, int, int, int]]:
        """Yield ``(text index, value, start, end)`` per run of a non-zero value containing a word."""
        nonzero = np.flatnonzero(values)
        breaks = (
            (np.diff(nonzero) - 1)
            | np.diff(self._rows[nonzero])
            | np.diff(values[nonzero])
        )
        for run in np.split(nonzero, np.flatnonzero(breaks) + 1):
            if not self._is_sign[run].all():
                row = self._rows[run[0]]
                start = self._starts[run[0]]
                end = self._ends[run[-1]]
                offset = self._offsets[row]
                yield row, values[run[0]], int(start - offset), int(end - offset)

    def graph(self, matches: Sequence[Sequence[Span]]) -> tuple[Graph, np.ndarray]:
        """Build the features and skip edges, given the regex matches for each text.

        Also returns a mask of unmatched tokens that are PII candidates: those with a mention after
        a context keyword or in an email's local part, and those that qualify by shape alone.
        """
        vocab = self._words.distinct
        codes = self._words.codes
        lower_vocab = pc.utf8_lower(vocab)
        lengths = as_numpy(pc.utf8_length(vocab))
        length_bin = np.searchsorted(_LENGTH_BIN_EDGES, lengths, "right").astype(
            np.uint8
        )[codes]
        case = np.where(self._is_sign, np.uint8(_SIGNS), _classify_casing(vocab)[codes])
        shape = case * _SIZES + length_bin
        keyword = _lookup_word_classes(lower_vocab, CONTEXT_KEYWORDS.values())[codes]
        match_type = self.paint(map(_expand_match_spans, self._texts, matches))
        mention_bin, skip_edges = self._mentions(
            lower_vocab, case, length_bin, match_type
        )
        punct_class = _lookup_word_classes(lower_vocab, _PUNCTUATION_CLASSES)[codes]
        token_class = np.where(punct_class > 0, punct_class + _SIGNS, case)
        token_class[
            ((token_class == _TITLE) | (token_class == _UPPER)) & (mention_bin == 0)
        ] = _LOWER
        prev_keyword, distance = self._last_cue(keyword, token_class == _LOWER)
        digit_length_bin = (case == _DIGITS) * (length_bin + 1)

        feature_crosses = (
            (shape, match_type, prev_keyword),
            (case, mention_bin, keyword),
            (case, prev_keyword, distance, self._shift(token_class, 1)),
            (token_class, self._shift(token_class, 1), self._shift(self._gaps, 1)),
            (token_class, self._shift(token_class, -1), self._gaps),
            (
                shape,
                self._shift(digit_length_bin, 2),
                self._shift(digit_length_bin, -2),
            ),
        )
        features, offset = [], 0
        for attributes, cardinalities in zip(
            feature_crosses, _FEATURE_SHAPES, strict=True
        ):
            feature_ids = np.zeros(len(codes), np.int32)
            for attribute, cardinality in zip(attributes, cardinalities, strict=True):
                feature_ids = feature_ids * cardinality + attribute
            features.append(feature_ids + offset)
            offset += math.prod(cardinalities)
        has_candidate_shape = (case == _DIGITS) | (case == _KEY_LIKE) | (case == _SIGNS)
        is_candidate = (
            (prev_keyword > 0) | (match_type == _MAILBOX) | has_candidate_shape
        )
        np.logical_or.at(is_candidate, skip_edges[0], is_candidate[skip_edges[1]])
        is_candidate[skip_edges[1]] = is_candidate[skip_edges[0]]
        return Graph(features, self._words.bounds, skip_edges), is_candidate & (
            match_type == _PLAIN
        )

    def _mentions(
        self,
        lower_vocab: pa.Array,
        case: np.ndarray,
        length_bin: np.ndarray,
        match_type: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Link each mention of an entity-like word to its first mention in the text, ignoring case.

        A word of three or more characters is entity-like if it has capitals or digits, or is in an
        email's local part, unless the text also uses it in lowercase or repeats it at every other
        token. Returns each token's binned mention count (0 if not entity-like) and the skip edges.
        """
        lower_codes = lower_vocab.dictionary_encode().indices.to_numpy()[
            self._words.codes
        ]
        keys = self._rows * len(lower_vocab) + lower_codes
        is_repetitive = (keys == self._shift(keys + 1, 2) - 1) & (
            keys == self._shift(keys + 1, 4) - 1
        )
        is_ordinary = ((case == _LOWER) | is_repetitive) & (match_type == _PLAIN)
        ordinary_keys = np.sort(np.append(keys[is_ordinary], np.iinfo(np.int64).max))
        candidates = np.flatnonzero(
            ~is_ordinary
            & (match_type != _MATCHED)
            & (case != _SIGNS)
            & (length_bin >= 2)
        )
        mentions = candidates[
            ordinary_keys[ordinary_keys.searchsorted(keys[candidates])]
            != keys[candidates]
        ]
        _, first_indices, group_ids, counts = np.unique(
            keys[mentions], return_index=True, return_inverse=True, return_counts=True
        )
        edges = np.stack([mentions[first_indices][group_ids], mentions])
        mention_bin = np.zeros(len(keys), np.uint8)
        mention_bin[mentions] = (
            1 + np.searchsorted(_MENTION_BIN_EDGES, counts, "right")[group_ids]
        )
        return mention_bin, edges[:, edges[0] != edges[1]]

    def _last_cue(
        self, keyword: np.ndarray, is_ordinary: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's preceding keyword class and distance, if no ordinary word intervenes."""
        classes, distances = np.zeros((2, len(keyword)), np.uint8)
        positions = np.flatnonzero(keyword)
        for distance in range(1, _CONTEXT_WINDOW + 1):
            positions = positions[
                positions + distance < self._words.bounds[self._rows[positions] + 1]
            ]
            targets = positions + distance
            classes[targets], distances[targets] = keyword[positions], distance
            positions = positions[~is_ordinary[targets] & (keyword[targets] == 0)]
        return classes, distances

    def _shift(self, values: np.ndarray, lag: int) -> np.ndarray:
        """Return the value ``lag`` tokens earlier, or 0 if that position is outside the text."""
        return np.roll(values, lag) * self._inside(lag)

    def _inside(self, lag: int) -> np.ndarray:
        in_bounds = np.ones(len(self._rows), bool)
        excluded = np.add.outer(self._words.bounds, np.arange(min(lag, 0), max(lag, 0)))
        in_bounds[excluded[(excluded >= 0) & (excluded < len(in_bounds))]] = False
        return in_bounds


def _character_classes(max_code_point: int) -> np.ndarray:
    characters = np.arange(max_code_point + 1, dtype=np.uint32).view("U1")
    is_word_char = np.char.isalnum(characters) | (characters == "_")
    classes = np.select(
        [np.char.isspace(characters), is_word_char], [_SPACE, _WORD], _SIGN
    )
    return classes.astype(np.uint8)


def _classify_casing(words: pa.Array) -> np.ndarray:
    masks = {
        _DIGITS: pc.utf8_is_digit(words),
        _MIXED: pc.invert(pc.utf8_is_alpha(words)),
        _LOWER: pc.utf8_is_lower(words),
        _TITLE: pc.utf8_is_title(words),
        _UPPER: pc.utf8_is_upper(words),
    }
    cases = np.select(
        list(map(as_numpy, masks.values())), list(masks), _LETTERS
    ).astype(np.uint8)
    is_long = as_numpy(pc.binary_length(words)) >= 12
    for index in np.flatnonzero(is_long & (cases != _LOWER) & (cases != _TITLE)):
        word = words[index].as_py()
        if (
            is_card(word)
            if word.isdigit()
            else len(word) >= 20 and word.startswith(KEY_PREFIXES)
        ):
            cases[index] = _KEY_LIKE
    return cases


def _lookup_word_classes(words: pa.Array, classes: Iterable[str]) -> np.ndarray:
    """Return the 1-based index of the space-separated class containing each word, or 0 if none."""
    class_ids = {
        word: i for i, members in enumerate(classes, 1) for word in members.split()
    }
    indices = pc.index_in(words, pa.array(list(class_ids))).fill_null(-1).to_numpy()
    return np.array([*class_ids.values(), 0], np.uint8)[indices]


def _expand_match_spans(
    text: str, matches: Sequence[Span]
) -> Iterable[tuple[int, int, int]]:
    for pii_type, start, end in matches:
        yield _MATCHED, start, end
        if pii_type == "email":
            yield _MAILBOX, start, text.index("@", start)
