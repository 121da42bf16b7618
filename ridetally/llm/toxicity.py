"""Score toxicity using gradient-boosted trees over dense features, with isotonic calibration.

A fixed lexicon covers common English abuse. A second lexicon of words and prefixes is learned from the labeled data,
so it covers the same languages. To avoid target leakage, training features come from out-of-fold lexicons, and the
calibration is fitted on out-of-fold tree margins.
Scoring is a single pass over the texts with no shuffle.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridetally.llm.arrays import (
    HashLookup,
    to_list_array,
    count_per_segment,
    map_portions,
    run_bounds,
    rebatch_by_text_bytes,
)
from ridetally.llm.boosting import (
    BoostedTrees,
    Calibration,
    fit_isotonic,
    fit_trees,
    sigmoid,
)
from ridetally.llm.corpus import text_or_empty
from ridetally.llm.stages import StagedWorkspace
from ridetally.llm.words import (
    Words,
    between,
    is_any_of,
    is_letter,
    normalised_words,
    terminated_bytes,
)

# Common English insults, profanity and threatening words.
ABUSIVE_WORDS = (
    "asshole bastard bitch bullshit clown coward creep crap cretin damn degenerate disgusting dumb dumbass filth fool "
    "freak fuck fucking garbage hate idiot idiotic idiots imbecile jerk kill liar loser losers moron morons pathetic "
    "pig scum scumbag shit slut stupid trash ugly useless vermin vile whore worthless"
).split()
# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON_PRONOUNS = "you your yours yourself u ur du dich dir dein deine euch tu toi ton vous votre tú usted".split()

FEATURES = (
    "weighted_density",
    "weighted_hits",
    "strongest_hit",
    "abuse_density",
    "strong_density",
    "addressed_density",
    "second_person_density",
    "capital_rate",
    "exclamation_rate",
    "punctuation_rate",
    "masked_letter_rate",
    "stretched_letter_rate",
)
_DIGITS_AS_LETTERS = bytes.maketrans(b"013457", b"oieast")
_STEM_BYTES = (4, 5, 6, 7)
_FOLDS, _CALIBRATION_PARTS = 10, 5
_PRONOUN_WINDOW_WORDS = 4
_MAX_TERM_COUNT_PER_TEXT = 3
_LEAST_LIFT, _LEAST_EVIDENCE, _STRONG = 8, 6, 0.5
_DOUBTFUL_USES, _DOUBTFUL_WORDS = 8, 20
_TIE_BREAK = 1e-3


class Lexicon:
    """Hash lookups for the fixed word lists and the toxic terms learned from labeled texts."""

    def __init__(
        self,
        abusive_words: Sequence[str],
        terms: np.ndarray,
        uses: np.ndarray,
        toxic_prior: float,
    ) -> None:
        """Build the lexicon from each term's counts in toxic and clean texts (``uses``).

        Terms are tested by the log-likelihood ratio of their observed toxic rate against the base rate ``toxic_prior``.
        """
        self._abuse, self._second_person = (
            HashLookup(_tokenize(pa.array([" ".join(words)])).hashes)
            for words in (abusive_words, SECOND_PERSON_PRONOUNS)
        )
        lift = uses / np.outer(
            [toxic_prior, 1 - toxic_prior], np.maximum(uses.sum(axis=0), 1)
        )
        log_likelihood_ratio = (uses * np.log(np.maximum(lift, 1e-12))).sum(axis=0)
        selected = (log_likelihood_ratio >= _LEAST_EVIDENCE) & (
            lift[0] >= _LEAST_LIFT * lift[1]
        )
        selected &= uses[0] > _MAX_TERM_COUNT_PER_TEXT
        self._learnt = HashLookup(terms[selected])
        # Smooth the toxic rate toward 0, so a term needs many occurrences for its weight to approach 1.
        self._weights = uses[0, selected] / (
            uses[:, selected].sum(axis=0) + _DOUBTFUL_USES
        )

    def features(self, texts: pa.Array) -> np.ndarray:
        """Compute one row of :data:`FEATURES` per text."""
        words = _tokenize(texts)
        is_abusive = self._abuse.contains(words.hashes)
        is_pronoun = self._second_person.contains(words.hashes)
        weights = is_abusive.astype(np.float64)
        for terms in _extract_term_hashes(words):
            matched, term_indices = self._learnt.matches(terms)
            weights[matched] = np.maximum(weights[matched], self._weights[term_indices])
        # Consecutive duplicate words count once toward both the hits and the text length.
        is_run_start = np.ones(len(weights), bool)
        is_run_start[1:] = words.hashes[1:] != words.hashes[:-1]
        is_run_start[words.bounds[:-1][words.counts() > 0]] = True
        hits = is_run_start & (weights > 0)
        length = count_per_segment(is_run_start, words.bounds) + _DOUBTFUL_WORDS
        word_masks = (
            is_abusive & is_run_start,
            hits & (weights >= _STRONG),
            _find_hits_near_pronouns(words, hits, is_pronoun),
            is_pronoun,
        )
        densities = [
            count_per_segment(mask, words.bounds) / length for mask in word_masks
        ]
        text_indices = words.text_of(np.flatnonzero(hits))
        max_weights = np.zeros(len(texts))
        np.maximum.at(max_weights, text_indices, weights[hits])
        weighted_hits = np.bincount(text_indices, weights[hits] ** 2, len(texts))

        data, bounds = terminated_bytes(texts)
        letter_mask = is_letter(data)
        char_masks = (
            between(data, "A", "Z"),
            is_any_of(data, b"!?"),
            between(data, "!", "/"),
            letter_mask[:-2] & is_any_of(data[1:-1], b"013457@$*!#") & letter_mask[2:],
            letter_mask[:-2] & (data[:-2] == data[1:-1]) & (data[:-2] == data[2:]),
        )
        rates = (
            count_per_segment(mask, bounds) / np.diff(bounds) for mask in char_masks
        )
        return np.column_stack(
            [weighted_hits / length, weighted_hits, max_weights, *densities, *rates]
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity model of bounded size that can be pickled and reused in another session."""

    lexicon: Lexicon
    trees: BoostedTrees
    calibration: Calibration

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace ``score``: the probability that the row's full ``text`` is toxic.

        Only ``text`` is read, so null ids and duplicate rows are preserved. Null text is treated as empty.
        """

        @F.arrow_udf("double")
        def score_toxicity(texts: pa.Array) -> pa.Array:
            return map_portions(self._chances, texts)

        return docs.withColumn("score", score_toxicity(text_or_empty()))

    def drop_toxic(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Return the rows that score below ``threshold``, with their columns unchanged."""
        scored = self.score(docs.select("text", F.struct("*").alias("row")))
        return scored.filter(F.col("score") < threshold).select("row.*")

    def _chances(self, texts: pa.Array) -> pa.Array:
        """Return calibrated probabilities, with a small raw-score term to break ties where the calibration is flat."""
        margins = self.trees.margins(self.lexicon.features(texts))
        return pa.array(
            (1 - _TIE_BREAK) * self.calibration(margins) + _TIE_BREAK * sigmoid(margins)
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    max_terms: int = 20_000,
    abusive_words: Sequence[str] = tuple(ABUSIVE_WORDS),
) -> ToxicityModel:
    """Fit a toxicity model on ``docs`` joined to ``labels`` (``doc_id``, ``toxic`` as 0 or 1).

    Samples at most ``max_rows`` labels by lowest id hash and learns at most ``max_terms`` terms. Null labels and ids
    are ignored. Duplicate ids are resolved by taking the maximum label and the maximum text. The model does not depend
    on partitioning. Without toxic examples, it scores every text near 0.
    """
    valid_labels = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy(
        "doc_id"
    )
    valid_labels = valid_labels.agg(
        (F.max(F.col("toxic").cast("int")) > 0).alias("toxic")
    )
    with StagedWorkspace() as workspace:
        sampled_labels = F.broadcast(
            valid_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
        )
        sample = docs.select("doc_id", text_or_empty().alias("text")).join(
            sampled_labels, "doc_id"
        )
        sample = sample.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
        # Deduplicate texts; otherwise every word in a repeated text would appear predictive of its label.
        sample = sample.select(
            "text", "toxic", F.pmod(F.xxhash64("text"), F.lit(_FOLDS)).alias("fold")
        ).distinct()
        sample, row_count, toxic_count = workspace.store_and_measure(
            sample.sortWithinPartitions("fold", "toxic"),
            F.count("*"),
            F.count_if("toxic"),
        )
        terms, counts = _select_toxic_terms(sample, max_terms)
        prior = (toxic_count + 1) / (row_count + 2)
        out_of_fold_lexicons = [
            Lexicon(abusive_words, terms, counts.sum(axis=0) - fold_counts, prior)
            for fold_counts in counts
        ]
        training_df = sample.mapInArrow(
            partial(_build_training_rows, out_of_fold_lexicons), "values array<double>"
        )
        matrix = np.array(
            sorted(values for (values,) in training_df.collect())
        ).reshape(-1, len(FEATURES) + 2)

    features = matrix[:, :-2]
    targets = matrix[:, -2]
    folds = matrix[:, -1]
    margins = np.zeros(len(features))
    for split in range(_CALIBRATION_PARTS):
        held_out = folds % _CALIBRATION_PARTS == split
        margins[held_out] = fit_trees(features[~held_out], targets[~held_out]).margins(
            features[held_out]
        )
    lexicon = Lexicon(abusive_words, terms, counts.sum(axis=0), prior)
    return ToxicityModel(
        lexicon, fit_trees(features, targets), fit_isotonic(margins, targets)
    )


def _tokenize(texts: pa.Array) -> Words:
    return normalised_words(texts, _DIGITS_AS_LETTERS)


def _extract_term_hashes(words: Words) -> list[np.ndarray]:
    return [words.hashes, *map(words.prefix_hashes, _STEM_BYTES)]


def _find_hits_near_pronouns(
    words: Words, hits: np.ndarray, is_pronoun: np.ndarray
) -> np.ndarray:
    """Return a mask of the hits within ``_PRONOUN_WINDOW_WORDS`` words of a pronoun in the same text."""
    hit_positions = np.flatnonzero(hits)
    pronoun_positions = np.flatnonzero(is_pronoun)
    text_indices = words.text_of(hit_positions)
    start = np.maximum(
        hit_positions - _PRONOUN_WINDOW_WORDS, words.bounds[text_indices]
    )
    stop = np.minimum(
        hit_positions + _PRONOUN_WINDOW_WORDS + 1, words.bounds[text_indices + 1]
    )
    near_pronoun = np.zeros_like(hits)
    near_pronoun[hit_positions] = np.searchsorted(
        pronoun_positions, start
    ) < np.searchsorted(pronoun_positions, stop)
    return near_pronoun


def _iter_fold_label_runs(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.Array, int, bool]]:
    """Yield runs of consecutive texts with the same fold and label."""
    for batch in rebatch_by_text_bytes(batches):
        folds = batch["fold"].to_numpy()
        toxic = batch["toxic"].to_numpy(zero_copy_only=False)
        bounds = run_bounds(folds, toxic)
        for start, stop in zip(bounds, bounds[1:]):
            yield batch["text"][start:stop], int(folds[start]), bool(toxic[start])


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count term occurrences in each run of texts, capped per text. ``cell`` encodes the fold and label."""
    for texts, fold, toxic in _iter_fold_label_runs(batches):
        words = _tokenize(texts)
        text_indices = np.repeat(np.arange(len(texts)), words.counts())
        lengths = words.ends - words.starts
        for terms, min_length in zip(_extract_term_hashes(words), (0, *_STEM_BYTES)):
            order = np.flatnonzero(lengths >= min_length)
            order = order[np.argsort(terms[order], kind="stable")]
            term_text_bounds = run_bounds(terms[order], text_indices[order])
            terms = terms[order[term_text_bounds[:-1]]]
            term_starts = run_bounds(terms)[:-1]
            columns = {
                "term": terms[term_starts].view(np.int64),
                "cell": np.full(len(term_starts), 2 * fold + (not toxic)),
                "uses": np.add.reduceat(
                    np.minimum(np.diff(term_text_bounds), _MAX_TERM_COUNT_PER_TEXT),
                    term_starts,
                ),
            }
            yield pa.record_batch(columns)


def _select_toxic_terms(
    sample: DataFrame, max_terms: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top terms by smoothed toxic rate, and their counts indexed by fold, label (toxic first) and term."""
    cell_counts = F.array(
        *(F.expr(f"sum(if(cell = {cell}, uses, 0))") for cell in range(2 * _FOLDS))
    )
    counts = sample.mapInArrow(_count_terms, "term long, cell long, uses long").groupBy(
        "term"
    )
    counts = counts.agg(
        F.expr("sum(if(cell % 2 = 0, uses, 0)) AS toxic"),
        F.expr("sum(uses) AS total"),
        cell_counts,
    )
    candidates = counts.filter(F.col("toxic") > _MAX_TERM_COUNT_PER_TEXT).toDF(
        "term", "toxic", "total", "uses"
    )
    weight = F.col("toxic") / (F.col("total") + _DOUBTFUL_USES)
    top_terms = candidates.orderBy(weight.desc(), "term").limit(max_terms).collect()
    term_counts = (
        np.array([row.uses for row in top_terms], np.int64)
        .reshape(-1, _FOLDS, 2)
        .transpose(1, 2, 0)
    )
    return (
        np.array([row.term for row in top_terms], np.int64).view(np.uint64),
        term_counts,
    )


def _build_training_rows(
    without_fold: list[Lexicon], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Build one numeric array per training text, containing its out-of-fold features, label and fold."""
    for texts, fold, toxic in _iter_fold_label_runs(batches):
        matrix = np.column_stack(
            [
                without_fold[fold].features(texts),
                np.tile([toxic, fold], (len(texts), 1)),
            ]
        )
        yield pa.record_batch(
            {
                "values": to_list_array(
                    matrix.ravel(), np.full(len(matrix), matrix.shape[1])
                )
            }
        )
