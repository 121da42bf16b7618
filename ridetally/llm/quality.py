"""A positive-unlabelled (PU) quality classifier, trained on trusted documents and unlabelled text with no negatives.

Unlabelled text is a mixture of positives and negatives, so the loss on negatives is estimated by subtracting the
positive share from the total loss. That estimate can fall below zero when a model overfits; clamping it at zero gives
the non-negative risk of Kiryo et al. (2017). The class prior is estimated by the best-bin method of Garg et al. (2021).

Each of eight features is discretised into five bins by distance from the trusted mean, and a text's combination of
bins is its cell. The model is additive over bins, so the risk depends only on per-cell counts. These cover every
document, and there are at most 5 ** 8 of them regardless of corpus size.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridetally.llm.arrays import (
    to_list_array,
    count_per_segment,
    map_portions,
    run_bounds,
)
from ridetally.llm.boosting import sigmoid
from ridetally.llm.corpus import text_or_empty
from ridetally.llm.stages import StagedWorkspace
from ridetally.llm.words import (
    SpanHashes,
    between,
    is_any_of,
    is_whitespace,
    is_letter,
    split_words,
)

FEATURES = (
    "capital_rate",
    "symbol_rate",
    "digit_rate",
    "sentence_mark_rate",
    "short_word_share",
    "log_word_length",
    "repeated_pair_share",
    "log_words",
)
# Bin edges for each feature, in standard deviations from the mean of the trusted documents.
_DEVIATION_THRESHOLDS = np.array([-12.0, -4.0, 4.0, 12.0])
_NUM_LEVELS = len(_DEVIATION_THRESHOLDS) + 1
_MIN_DEVIATION = 0.005
_STEPS, _RATE, _RIDGE = 600, 0.1, 2e-4


@dataclass(frozen=True)
class QualityModel:
    """Logistic quality model. The log odds of good text are ``bias`` plus ``weights[f, c]`` for each threshold
    ``cuts[f, c]`` that feature f exceeds. ``prior`` is the estimated fraction of good text in the corpus.
    """

    cuts: np.ndarray
    weights: np.ndarray
    bias: float
    prior: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace ``score``: the probability that the row's full ``text`` resembles the trusted documents.

        Only the text is read, so null ids and duplicate rows are preserved. Null text is treated as empty.
        """

        def predict_proba(texts: pa.Array) -> pa.Array:
            above_threshold = extract_text_features(texts)[:, :, None] > self.cuts
            return pa.array(
                sigmoid(self.bias + (above_threshold * self.weights).sum(axis=(1, 2)))
            )

        @F.arrow_udf("double")
        def score_quality(texts: pa.Array) -> pa.Array:
            return map_portions(predict_proba, texts)

        return docs.withColumn("score", score_quality(text_or_empty()))


def fit_quality(
    docs: DataFrame, trusted_ids: DataFrame, prior: float | None = None
) -> QualityModel:
    """Fit a quality model on all of ``docs``, using those with a ``doc_id`` in ``trusted_ids`` as positives.

    Trusted documents should be a representative sample of the good ones. Pass ``prior`` if the class prior is known.
    Rows with a null id are unlabelled, duplicate rows all count, duplicate trusted ids count once, and other columns
    are ignored. With no trusted documents there is nothing to train on, and every text scores 0.5.
    """
    if prior is not None and not 0 < prior <= 1:
        raise ValueError(f"prior must be in (0, 1], not {prior}")

    @F.arrow_udf("array<double>")
    def extract_features(texts: pa.Array) -> pa.Array:
        return map_portions(_extract_feature_lists, texts)

    with StagedWorkspace() as workspace:
        unlabelled = workspace.store(
            docs.select("doc_id", extract_features(text_or_empty()).alias("features"))
        )
        feature_cols = [F.col("features")[i] for i in range(len(FEATURES))]
        trusted, n_trusted, *moments = workspace.store_and_measure(
            unlabelled.join(trusted_ids.select("doc_id"), "doc_id", "left_semi"),
            F.count("*"),
            *map(F.avg, feature_cols),
            *map(F.stddev_pop, feature_cols),
        )
        if not n_trusted:
            zeros = np.zeros((len(FEATURES), len(_DEVIATION_THRESHOLDS)))
            return QualityModel(zeros, zeros, 0.0, prior or 0.5)
        means, stddevs = np.round(moments, 9).reshape(2, -1, 1)
        bin_edges = means + np.maximum(stddevs, _MIN_DEVIATION) * _DEVIATION_THRESHOLDS
        bins, positive_counts, total_counts = _count_cells(
            trusted, unlabelled, bin_edges
        )

    prior = prior or estimate_prior(
        np.abs(bins - _NUM_LEVELS // 2).sum(axis=1), positive_counts, total_counts
    )
    # Encode edges below the mean as -1 when not exceeded, so typical text is the origin and the ridge favours it.
    design_matrix = (
        (bins[:, :, None] > np.arange(len(_DEVIATION_THRESHOLDS))).astype(np.float32)
        - (_DEVIATION_THRESHOLDS < 0)
    ).reshape(len(bins), -1)
    weights, bias = minimise_non_negative_risk(
        design_matrix,
        positive_counts / positive_counts.sum(),
        total_counts / total_counts.sum(),
        prior,
    )
    weights = weights.reshape(bin_edges.shape)
    return QualityModel(
        bin_edges,
        weights,
        bias - float(weights[:, _DEVIATION_THRESHOLDS < 0].sum()),
        prior,
    )


def estimate_prior(
    outlier_scores: np.ndarray, positive_counts: np.ndarray, total_counts: np.ndarray
) -> float:
    """Estimate the class prior from each cell's outlier score and its trusted and total document counts.

    In any region, the fraction of all documents divided by the fraction of trusted ones is at least the prior, with
    equality where there are no negatives. Use the outlier score cutoff with the lowest upper bound on this ratio.
    """
    positive_cdf, total_cdf = (
        np.bincount(outlier_scores, counts).cumsum() / counts.sum()
        for counts in (positive_counts, total_counts)
    )
    positive_cdf, total_cdf = (
        positive_cdf[positive_cdf > 0],
        total_cdf[positive_cdf > 0],
    )
    sampling_error = np.sqrt(1 / positive_counts.sum()) + np.sqrt(
        1 / total_counts.sum()
    )
    best_idx = np.argmin((total_cdf + sampling_error) / positive_cdf)
    return float(min(1.0, total_cdf[best_idx] / positive_cdf[best_idx]))


def minimise_non_negative_risk(
    design_matrix: np.ndarray,
    positive_dist: np.ndarray,
    unlabelled_dist: np.ndarray,
    prior: float,
) -> tuple[np.ndarray, float]:
    """Fit a logistic model with Adam and return its weights and bias.

    ``positive_dist`` (P) and ``unlabelled_dist`` (U) are distributions over the rows of ``design_matrix``.
    The risk is ``prior * loss(P as positive) + max(0, loss(U as negative) - prior * loss(P as negative))``.
    While the difference is negative, take a gradient ascent step on it instead. The loss is the probability of the
    wrong class. Because it is bounded, a few cells with undersampled unlabelled text cannot drive it below zero.
    """
    parameters, first_moment, second_moment = np.zeros((3, design_matrix.shape[1] + 1))
    negative_mass = unlabelled_dist - prior * positive_dist
    for step in range(1, _STEPS + 1):
        margins = (
            design_matrix @ parameters[1:].astype(design_matrix.dtype) + parameters[0]
        )
        probs = sigmoid(margins)
        margin_grads = (
            probs
            * (1 - probs)
            * (
                -negative_mass
                if negative_mass @ probs < 0
                else negative_mass - prior * positive_dist
            )
        )
        gradient = np.concatenate(
            [
                [margin_grads.sum()],
                margin_grads.astype(design_matrix.dtype) @ design_matrix
                + _RIDGE * parameters[1:],
            ]
        )
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-9)
        )
        parameters = parameters - _RATE * (1 - step / _STEPS) * direction
    return parameters[1:], float(parameters[0])


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of :data:`FEATURES` per text. Rates are smoothed because they are noisy for short texts."""
    words = split_words(texts)
    data = words.data
    counts = words.counts()
    lengths = words.ends - words.starts
    letter = is_letter(data)
    digit = between(data, "0", "9")
    whitespace = is_whitespace(data)
    punctuation = is_any_of(data, b".,;:'")
    char_masks = (
        between(data, "A", "Z"),
        ~(letter | digit | whitespace | punctuation),
        digit,
        punctuation,
    )
    non_space_bytes = np.diff(words.byte_bounds) - count_per_segment(
        whitespace, words.byte_bounds
    )
    rates = [
        count_per_segment(mask, words.byte_bounds) / (non_space_bytes + 50)
        for mask in char_masks
    ]
    short_words = count_per_segment((lengths <= 3) & letter[words.starts], words.bounds)

    # A bigram counts as a repeat if its two words are equal or it occurred earlier in the same text.
    text_idx = np.repeat(np.arange(len(texts), dtype=np.uint64), counts)
    is_eligible = (text_idx[1:] == text_idx[:-1]) & (
        words.hashes[1:] != words.hashes[:-1]
    )
    bigrams = np.sort(
        (text_idx[1:] << 40 | SpanHashes(words).of_all(2) >> 24)[is_eligible]
    )
    n_distinct = np.bincount(
        (bigrams[run_bounds(bigrams)[:-1]] >> 40).view(np.int64), minlength=len(texts)
    )
    n_repeats = np.maximum(counts - 1, 0) - n_distinct
    word_features = (
        (short_words + 3) / (counts + 10),
        np.log((non_space_bytes + 50) / (counts + 10)),
        n_repeats / (counts + 10),
    )
    return np.column_stack([*rates, *word_features, np.log1p(counts)])


def _extract_feature_lists(texts: pa.Array) -> pa.Array:
    return to_list_array(
        extract_text_features(texts).ravel(), np.full(len(texts), len(FEATURES))
    )


def _count_cells(
    trusted: DataFrame, unlabelled: DataFrame, bin_edges: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the bin indices, trusted document count and total document count of each non-empty cell."""
    cell_expr = " + ".join(
        f"if(features[{i}] > {edge!r}D, {_NUM_LEVELS**i}, 0)"
        for i, feature_edges in enumerate(bin_edges.tolist())
        for edge in feature_edges
    )
    combined = trusted.selectExpr(f"{cell_expr} AS cell", "true AS trusted").union(
        unlabelled.selectExpr(cell_expr, "false")
    )
    counts = combined.groupBy("cell").agg(
        F.count_if("trusted"), F.count_if(~F.col("trusted"))
    )
    cells, positive_counts, total_counts = np.array(
        sorted(counts.collect()), np.int64
    ).T
    return (
        cells[:, None] // _NUM_LEVELS ** np.arange(len(FEATURES)) % _NUM_LEVELS,
        positive_counts,
        total_counts,
    )
