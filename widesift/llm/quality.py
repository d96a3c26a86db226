"""Rank documents by quality with a Bradley-Terry model and classify them by a quantile threshold.

A document's *strength* is a weighted sum of its features, and it is preferred to another with
probability sigmoid(own strength - other strength). The weights minimise the pairwise logistic loss,
which depends only on feature differences. Strengths are relative, so the threshold between good and
poor quality is a quantile of all documents' strengths.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, exp, struct, xxhash64, zip_with

from widesift.llm.quality_features import FEATURES, extract_quality_features
from widesift.llm.texts import select_id_and_text, map_texts
from widesift.operators.describe import quantile, tally
from widesift.operators.sampling import sample_by_lowest_hash
from widesift.sources.workspace import checkpoint

# Training sample size limits: labelled documents per class, and preference pairs.
LABELLED_PER_CLASS = 10_000
MAX_PAIRS = 50_000


def classify_quality(
    documents: DataFrame,
    labels: DataFrame,
    poor_share: float | None = None,
    max_per_class: int = LABELLED_PER_CLASS,
) -> DataFrame:
    """Fit a ranker on ``labels`` (``doc_id``, ``quality``) and apply ``classify_by_quantile``.

    ``poor_share`` defaults to the result of ``estimate_poor_share``. Scores use only text features.
    Labels other than 0 and 1 and labels with no matching document are ignored. Training needs both
    classes; otherwise all documents tie, score 0.5 and pass. Null texts are scored as empty
    strings, and rows with null or duplicate ids are preserved.
    """
    features = checkpoint(text_features(documents))
    valid_labels = (
        labels.select("doc_id", "quality").filter(col("quality").isin(0, 1)).distinct()
    )
    labelled = checkpoint(_deduplicate_by_id(features).join(valid_labels, "doc_id"))
    weights = fit_ranker(labelled, build_preference_pairs(labelled, max_per_class))
    ranked = features.select("doc_id", strength(weights).alias("strength"))
    if poor_share is None:
        sample = _sample(labelled, 2 * max_per_class, "doc_id", "quality")
        poor_share = estimate_poor_share(
            ranked, sample.withColumn("strength", strength(weights))
        )
    return classify_by_quantile(ranked, poor_share)


def text_features(documents: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and the ``FEATURES`` of its full text, without a shuffle."""
    return map_texts(
        select_id_and_text(documents),
        lambda batch: dict(zip(FEATURES, extract_quality_features(batch["text"]).T)),
        ", ".join(f"{name} double" for name in FEATURES),
    )


def build_preference_pairs(
    labels: DataFrame, max_per_class: int = LABELLED_PER_CLASS, pairs_per_doc: int = 5
) -> DataFrame:
    """Pair documents of quality 1 (``winner``) with documents of quality 0 (``loser``).

    Sample up to ``max_per_class`` documents per class by id hash. Each document in the larger class
    is paired round-robin with up to ``pairs_per_doc`` from the other, which limits the number of
    pairs and uses all sampled documents evenly.
    """
    good_ids, poor_ids = (
        _sample(
            labels.filter(col("quality") == label).select("doc_id"),
            max_per_class,
            "doc_id",
        ).toArrow()["doc_id"]
        for label in (1, 0)
    )
    shifts, indices = np.indices(
        (
            min(pairs_per_doc, len(good_ids), len(poor_ids)),
            max(len(good_ids), len(poor_ids)),
        )
    )
    shifted = (indices + shifts).ravel()
    winners, losers = (
        (shifted, indices.ravel())
        if len(good_ids) < len(poor_ids)
        else (indices.ravel(), shifted)
    )
    pairs = {
        "winner": good_ids.take(winners % max(len(good_ids), 1)),
        "loser": poor_ids.take(losers % max(len(poor_ids), 1)),
    }
    return labels.sparkSession.createDataFrame(pa.table(pairs))


def fit_ranker(
    features: DataFrame,
    preferences: DataFrame,
    max_pairs: int = MAX_PAIRS,
    l2_penalty: float = 1.0,
) -> dict[str, float]:
    """Fit one weight per feature from ``preferences``, a table of ``winner`` and ``loser`` ids.

    At most ``max_pairs`` are sampled by hash. Pairs with an unknown or null id are ignored, and
    duplicate pairs each count. With no pairs, all weights are 0. ``l2_penalty`` applies after
    scaling the feature differences to unit root mean square.
    """
    vectors = _deduplicate_by_id(features).select("doc_id", array(*FEATURES))
    pairs = (
        _sample(
            preferences.select("winner", "loser").dropna(), max_pairs, "winner", "loser"
        )
        .join(vectors.toDF("winner", "better"), "winner")
        .join(vectors.toDF("loser", "worse"), "loser")
        .select(
            "winner",
            "loser",
            zip_with("better", "worse", lambda a, b: a - b).alias("lead"),
        )
    )
    difference_lists = (
        pairs.toArrow().sort_by("winner").sort_by("loser")["lead"].combine_chunks()
    )
    differences = difference_lists.flatten().to_numpy().reshape(-1, len(FEATURES))
    scales = np.sqrt(np.square(differences).sum(axis=0) / max(len(differences), 1))
    scales[scales == 0] = 1
    weights = _minimise_logistic_loss(differences / scales, l2_penalty) / scales
    return dict(zip(FEATURES, weights.tolist()))


def strength(weights: dict[str, float]) -> Column:
    """Compute the Bradley-Terry log strength from the columns of ``text_features``."""
    return sum(col(name) * weight for name, weight in weights.items())


def estimate_poor_share(ranked: DataFrame, sample: DataFrame) -> float:
    """Average the poor-quality probability over all documents, calibrated on a labelled sample.

    This is much more accurate than the fraction of poor labels, which has high sampling error when
    there are few labels.
    """
    labelled = sample.select("strength", "quality").toArrow()
    strengths = labelled["strength"].to_numpy()
    signs = 1.0 - 2 * labelled["quality"].to_numpy()
    slope, intercept = _minimise_logistic_loss(
        np.stack([strengths * signs, signs], axis=1), 1e-3
    )
    poor_probability = _sigmoid(col("strength") * float(slope) + float(intercept))
    return ranked.agg(avg(poor_probability)).first()[0] or 0.0


def classify_by_quantile(ranked: DataFrame, poor_share: float) -> DataFrame:
    """Return ``doc_id`` and ``strength`` with added ``score`` and ``predicted`` columns.

    The threshold is the exact, interpolated ``poor_share`` quantile of all strengths. The score is
    the probability of being preferred to a document at the threshold. ``predicted`` is 1 for scores
    of at least 0.5, so all documents tied at the threshold pass.
    """
    if not 0 <= poor_share <= 1:
        raise ValueError("poor_share must lie between 0 and 1")
    strength_counts = tally(ranked.select(col("strength").alias("value")), [])
    threshold = quantile(strength_counts, [], poor_share).first()["quantile"] or 0.0
    score = _sigmoid(col("strength") - threshold)
    predicted = (score >= 0.5).cast("int")
    return ranked.select(
        "doc_id", "strength", score.alias("score"), predicted.alias("predicted")
    )


def _minimise_logistic_loss(
    signed_features: np.ndarray, l2_penalty: float
) -> np.ndarray:
    """Find w minimising sum(log(1 + exp(-row @ w))) + l2_penalty * w @ w / 2 by Newton's method."""

    def loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, -signed_features @ weights).sum()
            + l2_penalty * weights @ weights / 2
        )

    weights, improvement = np.zeros(signed_features.shape[1]), math.inf
    while improvement > 1e-9:
        error_probs = np.exp(-np.logaddexp(0, signed_features @ weights))
        hessian = (
            signed_features.T * (error_probs * (1 - error_probs))
        ) @ signed_features + l2_penalty * np.eye(len(weights))
        step = np.linalg.solve(
            hessian, error_probs @ signed_features - l2_penalty * weights
        )
        while (improvement := loss(weights) - loss(weights + step)) < 0:
            step /= 2
        weights = weights + step
    return weights


def _deduplicate_by_id(features: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id``, keeping the lexicographically largest feature vector."""
    max_features = F.max(struct(*FEATURES)).alias("features")
    return features.groupBy("doc_id").agg(max_features).select("doc_id", "features.*")


def _sample(df: DataFrame, max_rows: int, *keys: str) -> DataFrame:
    return sample_by_lowest_hash(df, xxhash64(*keys), max_rows, df.count())


def _sigmoid(value: Column) -> Column:
    return 1 / (1 + exp(-value))
