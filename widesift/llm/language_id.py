"""Language identification using unigram models marginalized over all subword segmentations.

All languages share a fixed public vocabulary, with byte fallback so that any text can be encoded.
Each language has its own piece probabilities. The likelihood of a text is the sum, over all of its
segmentations, of the product of those probabilities; the forward algorithm computes it exactly.
Training uses expectation-maximization (EM), with one Spark aggregation per iteration.

No piece spans certain byte pairs, so the sum factorizes into words at those boundaries. Each
distinct word is processed once. Case is ignored, as are words with no letters. Runs longer than
4,096 characters are split into several words; this drops no text, only pieces that span a split.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from widesift.functions.columns import unique_column_name
from widesift.llm.sentence_pieces import MODEL_FILE, SPACE_MARKER, get_text_piece_ids
from widesift.llm.texts import (
    PerWorker,
    select_id_and_text,
    read_tokenizer,
    slice_batches,
    make_text_udf,
)
from widesift.llm.words import (
    WordCache,
    Words,
    as_numpy,
    build_split_table,
    segment_ids,
    split_at_boundaries,
    utf8_bytes,
)
from widesift.sources.workspace import checkpoint

UNDETERMINED = "und"

# Smoothing weights for the distribution pooled across languages and for the uniform distribution.
_POOLED, _UNIFORM = 1e-2, 1e-4
# Fraction of a language's words that may be in no known language, e.g. keys, hashes, other scripts.
_FOREIGN_WORD_RATE = 0.05
_MAX_WORD_LENGTH = 4096
_LATTICE_CELLS = 1 << 19
_MAX_CACHED_SCORES = 2_400_000
_WORDS_PER_TASK = 100_000


@dataclass(frozen=True)
class LanguageModel:
    """A piece-by-language matrix of log probabilities, with a log prior for each language."""

    pieces: Sequence[bytes]
    languages: Sequence[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray


def fit_languages(
    documents: DataFrame,
    sample_bytes: int = 4 << 20,
    n_iterations: int = 3,
    vocabulary_path: str | None = None,
) -> LanguageModel:
    """Train a model on the ``text`` and ``lang`` columns, skipping rows with a null ``lang``.

    Each language is trained on whole texts, sampled by text hash to an expected total of
    ``sample_bytes``, or on all of its texts if they total less. Priors use all labelled rows,
    including duplicates. If there are no labelled rows, the model has no languages.
    """
    spark = documents.sparkSession
    pieces = _read_pieces(vocabulary_path)
    labelled_df = select_id_and_text(documents, col("lang").cast("string")).dropna(
        subset="lang"
    )
    language_stats = (
        labelled_df.groupBy("lang")
        .agg(count("*"), F.sum(octet_length("text")))
        .collect()
    )
    if not language_stats:
        return LanguageModel(pieces, [], np.zeros(0), np.zeros((len(pieces), 0)))
    languages, n_rows, n_bytes = map(list, zip(*sorted(language_stats)))

    vocabulary = PerWorker(spark, Vocabulary, pieces)
    language_index = (array_position(lit(languages), col("lang")) - 1).cast("int")
    sample_rate = lit([sample_bytes / max(size, 1) for size in n_bytes])[language_index]
    is_sampled = pmod(xxhash64("text"), lit(1 << 40)) / (1 << 40) < sample_rate
    word_counts_df = checkpoint(
        labelled_df.filter(is_sampled)
        .select(language_index.alias("language"), "text")
        .mapInArrow(
            partial(_count_words, vocabulary), "language int, text string, count long"
        )
        .groupBy("language", "text")
        .agg(F.sum("count").alias("count"))
    )
    word_counts_df = word_counts_df.repartition(
        word_counts_df.count() // _WORDS_PER_TASK + 1
    )

    log_probabilities = _smooth(np.zeros((len(pieces), len(languages))))
    for _ in range(n_iterations):
        e_step = partial(_expected_piece_counts, vocabulary, log_probabilities)
        expected_counts_df = word_counts_df.mapInArrow(
            e_step, "cell long, count double"
        )
        totals = (
            expected_counts_df.groupBy("cell")
            .agg(F.sum("count").alias("count"))
            .toArrow()
        )
        counts = np.zeros(log_probabilities.shape)
        counts.flat[totals["cell"].to_numpy()] = totals["count"].to_numpy()
        log_probabilities = _smooth(counts)
    return LanguageModel(
        pieces, languages, np.log(n_rows / np.sum(n_rows)), log_probabilities
    )


def identify_languages(
    documents: DataFrame, model: LanguageModel, unknown_prior: float = 0.0
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and its posterior probability ``score`` for each row.

    Prediction uses only the text and requires no shuffle. Texts that are null or have no letters
    get ``und`` with score 0, as do all texts if the model has no languages. Ties are broken by
    language name, ascending. Null and duplicate ids pass through.

    ``unknown_prior`` is the prior probability that a text is in none of the model's languages, in
    which case all pieces are equally likely. If it is positive, an unseen script or gibberish still
    gets the closest language, but with a score near 0. A few foreign words, however long, do not
    have that effect.
    """
    prediction = _make_identifier_udf(documents, model, unknown_prior)(col("text"))
    return documents.select("doc_id", prediction.alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: Sequence[str] | None = None,
    unknown_prior: float = 0.0,
) -> DataFrame:
    """Return the rows predicted to be in ``languages`` (default: all model languages), unchanged.

    Rows are dropped if ``identify_languages`` labels them ``und`` or scores them below
    ``min_score``.
    """
    temp_col = unique_column_name(documents, "verdict")
    allowed_languages = set(model.languages if languages is None else languages) - {
        UNDETERMINED
    }
    scored_df = documents.withColumn(
        temp_col, _make_identifier_udf(documents, model, unknown_prior)(col("text"))
    )
    prediction = col(temp_col)
    return scored_df.filter(
        prediction.lang_pred.isin(allowed_languages) & (prediction.score >= min_score)
    ).drop(temp_col)


class Vocabulary:
    """A trie of pieces, with vectorized matching from every position in a batch of words."""

    def __init__(self, pieces: Sequence[bytes]):
        piece_ids = {piece: piece_id for piece_id, piece in enumerate(pieces)}
        prefixes = sorted(
            {piece[:n] for piece in pieces for n in range(1, len(piece) + 1)}
        )
        nodes = {b"": -1} | {prefix: node for node, prefix in enumerate(prefixes)}
        self._steps = pd.Index(
            [nodes[prefix[:-1]] * 256 + prefix[-1] for prefix in prefixes]
        )
        self._piece_at = np.array([piece_ids.get(prefix, -1) for prefix in prefixes])
        self._cuts = build_split_table(pieces)

    def split(self, texts: pa.Array) -> tuple[Words, np.ndarray]:
        """Split texts into words; also return a mask of the distinct words containing a letter."""
        normalized = pc.replace_substring(
            pc.utf8_lower(texts.cast(pa.string())), "\n", " "
        )
        space_prefixed = pc.binary_join_element_wise(" ", normalized, "")
        words = split_at_boundaries(space_prefixed, self._cuts, _MAX_WORD_LENGTH)
        return words, as_numpy(pc.match_substring_regex(words.distinct, r"\pL"))

    def matches(self, data: np.ndarray, limits: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the start, end and piece id of every match with ``end <= limits[start]``."""
        results, length = [], 0
        starts = np.arange(len(data))
        nodes = np.full(len(data), -1)
        while not results or len(starts):
            nodes = self._steps.get_indexer(nodes * 256 + data[starts + length])
            length += 1
            pieces = np.where(nodes >= 0, self._piece_at[nodes], -1)
            matched = np.flatnonzero(pieces >= 0)
            results.append((starts[matched], starts[matched] + length, pieces[matched]))
            active = np.flatnonzero((nodes >= 0) & (starts + length < limits[starts]))
            starts, nodes = starts[active], nodes[active]
        return tuple(map(np.concatenate, zip(*results)))


class Lattice:
    """Segmentation lattice for a batch of words: a state per byte boundary, an edge per piece."""

    def __init__(self, vocabulary: Vocabulary, words: pa.Array):
        data, offsets = utf8_bytes(words)
        word_ids = segment_ids(offsets)
        starts, ends, self._pieces = vocabulary.matches(data, offsets[1:][word_ids])
        self._words = word_ids[starts]
        self._starts, self._ends = starts + self._words, ends + self._words
        self._first = offsets[:-1] + np.arange(len(words))
        self._last = offsets[1:] + np.arange(len(words))
        self._states = len(data) + len(words)

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return a word-by-language matrix of log likelihoods."""
        forward = self._sweep(
            self._first, self._starts, self._ends, log_probabilities, self._pieces
        )
        return forward[self._last]

    def expected_counts(
        self,
        log_probabilities: np.ndarray,
        languages: np.ndarray,
        word_counts: np.ndarray,
    ) -> np.ndarray:
        """Sum expected piece counts using forward-backward, under each word's own language."""
        flat_indices = (
            self._pieces * log_probabilities.shape[1] + languages[self._words]
        )
        flat_log_probs = log_probabilities.ravel()
        forward = self._sweep(
            self._first, self._starts, self._ends, flat_log_probs, flat_indices
        )
        backward = self._sweep(
            self._last, self._ends, self._starts, flat_log_probs, flat_indices
        )
        edge_log_probs = (
            forward[self._starts] + flat_log_probs[flat_indices] + backward[self._ends]
        )
        edge_posteriors = np.exp(edge_log_probs - forward[self._last][self._words])
        return np.bincount(
            flat_indices,
            edge_posteriors * word_counts[self._words],
            flat_log_probs.size,
        )

    def _sweep(
        self,
        initial_states: np.ndarray,
        sources: np.ndarray,
        targets: np.ndarray,
        weights: np.ndarray,
        weight_indices: np.ndarray,
    ) -> np.ndarray:
        """Compute the log-sum-exp of all paths from the initial states, batching edges by depth."""
        log_sums = np.full((self._states, *weights.shape[1:]), -np.inf)
        log_sums[initial_states] = 0
        depths = np.abs(sources - initial_states[self._words])
        order = np.argsort(
            depths.astype(np.min_scalar_type(depths.max(initial=0))), kind="stable"
        )
        for edges in np.split(order, np.cumsum(np.bincount(depths))[:-1]):
            next_states = targets[edges]
            path_scores = log_sums.take(sources[edges], axis=0) + weights.take(
                weight_indices[edges], axis=0
            )
            log_sums[next_states] = np.logaddexp(
                log_sums.take(next_states, axis=0), path_scores
            )
        return log_sums


class _LanguageIdentifier:
    """Scores texts. Any column after ``languages`` is the unknown class and is never predicted."""

    def __init__(self, pieces, languages, log_priors, log_probabilities):
        self._vocabulary = Vocabulary(pieces)
        self._languages = np.array(languages, object)
        self._log_priors = log_priors
        self._log_probabilities = log_probabilities
        self._scores = WordCache(
            self._score_words, _MAX_CACHED_SCORES // max(len(log_priors), 4)
        )

    def __call__(self, texts: pa.Array) -> dict:
        if not len(self._languages):
            return {
                "lang_pred": [UNDETERMINED] * len(texts),
                "score": np.zeros(len(texts)),
            }
        words, has_letter = self._vocabulary.split(texts)
        scores = np.zeros((len(self._log_priors), len(has_letter)))
        score_bytes = b"".join(
            as_numpy(self._scores(words.distinct.filter(has_letter)))
        )
        scores[:, has_letter] = np.frombuffer(score_bytes).reshape(-1, len(scores)).T
        log_joint = np.stack(list(map(words.totals, scores)), axis=1) + self._log_priors
        odds = np.exp(log_joint - log_joint.max(axis=1, keepdims=True))
        best_indices = log_joint[:, : len(self._languages)].argmax(axis=1)
        posterior = odds[np.arange(len(best_indices)), best_indices] / odds.sum(axis=1)
        text_has_letter = words.totals(has_letter) > 0
        return {
            "lang_pred": np.where(
                text_has_letter, self._languages[best_indices], UNDETERMINED
            ),
            "score": posterior * text_has_letter,
        }

    def _score_words(self, words: list[str]) -> Iterator[bytes]:
        word_batch = pa.RecordBatch.from_pydict({"text": pa.array(words, pa.string())})
        for batch in slice_batches(
            [word_batch], _LATTICE_CELLS // len(self._log_priors)
        ):
            lattice = Lattice(self._vocabulary, batch["text"])
            scores = lattice.log_likelihoods(self._log_probabilities)
            known_scores, unknown_scores = np.hsplit(scores, [len(self._languages)])
            if unknown_scores.size:
                foreign_scores = unknown_scores + np.log(_FOREIGN_WORD_RATE)
                np.logaddexp(
                    known_scores + np.log1p(-_FOREIGN_WORD_RATE),
                    foreign_scores,
                    out=known_scores,
                )
            yield from map(np.ndarray.tobytes, scores)


def _make_identifier_udf(
    documents: DataFrame, model: LanguageModel, unknown_prior: float
) -> Callable[[Column], Column]:
    if not 0 <= unknown_prior < 1:
        raise ValueError("unknown_prior must be at least 0 and below 1")
    log_priors = model.log_priors
    log_probabilities = model.log_probabilities
    if unknown_prior:
        uniform_log_probs = np.full((len(model.pieces), 1), -np.log(len(model.pieces)))
        log_priors = np.append(
            log_priors + np.log1p(-unknown_prior), np.log(unknown_prior)
        )
        log_probabilities = np.hstack([log_probabilities, uniform_log_probs])
    identifier_args = (model.pieces, model.languages, log_priors, log_probabilities)
    identifier = PerWorker(
        documents.sparkSession, _LanguageIdentifier, *identifier_args
    )
    return make_text_udf(
        lambda texts: identifier.get()(texts), "lang_pred string, score double"
    )


def _read_pieces(path: str | None) -> list[bytes]:
    model = sentencepiece.SentencePieceProcessor(
        model_proto=read_tokenizer(path, MODEL_FILE)
    )
    pieces = {
        piece.replace(SPACE_MARKER, " ").lower().encode()
        for piece in get_text_piece_ids(model)
    }
    return sorted(pieces | {bytes([value]) for value in range(256)})


def _count_words(
    vocabulary: PerWorker, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        words, has_letter = vocabulary.get().split(batch["text"])
        languages = batch["language"].take(segment_ids(words.bounds))
        occurrences = pa.table({"language": languages, "code": words.codes})
        valid_occurrences = occurrences.filter(has_letter[words.codes])
        counts = valid_occurrences.group_by(["language", "code"], False).aggregate(
            [([], "count_all")]
        )
        columns = [
            counts["language"],
            words.distinct.take(counts["code"]),
            counts["count_all"],
        ]
        yield from pa.table(columns, ["language", "text", "count"]).to_batches()


def _expected_piece_counts(
    vocabulary: PerWorker,
    log_probabilities: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    totals = np.zeros(log_probabilities.size)
    for batch in slice_batches(batches, _LATTICE_CELLS):
        totals += Lattice(vocabulary.get(), batch["text"]).expected_counts(
            log_probabilities, batch["language"].to_numpy(), batch["count"].to_numpy()
        )
    flat_indices = np.flatnonzero(totals)
    yield pa.RecordBatch.from_pydict(
        {"cell": flat_indices, "count": totals[flat_indices]}
    )


def _smooth(counts: np.ndarray) -> np.ndarray:
    """Convert expected counts to smoothed log probabilities, so no piece has zero probability.

    A piece unseen in every language gets the same probability in each, regardless of corpus size.
    """
    totals = counts.sum(axis=0)
    language_probs = np.divide(
        counts, totals, out=np.full(counts.shape, 1 / len(counts)), where=totals > 0
    )
    smoothing_mass = _POOLED * language_probs.mean(
        axis=1, keepdims=True
    ) + _UNIFORM / len(counts)
    return np.log((1 - _POOLED - _UNIFORM) * language_probs + smoothing_mass)
