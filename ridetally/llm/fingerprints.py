"""Bottom-k text sketches, implemented with Spark built-in functions only.

A sketch is the sorted array of the k smallest distinct 64-bit hashes of a text's word shingles. The sketch of a union
is the bottom k of the input sketches, so pages, documents and whole sources can be aggregated without rereading them.
Sketches with fewer than k values contain every shingle, so their estimates are exact; otherwise the relative error is
about 1 / sqrt(k). Sketches must be built with the same k to be compared or merged.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridetally.llm.corpus import WORD_PATTERN, bind

SKETCH_SIZE = 256
_MAX_HASH = 2**63 - 1


def sketch(text: Column, k: int = SKETCH_SIZE, shingle_words: int = 5) -> Column:
    """Compute the sketch of a text without truncating it. Words are split on ASCII whitespace and not normalised.

    A text shorter than one shingle is treated as a single shingle. Null, empty or blank text yields an empty sketch.
    """
    if k < 2 or shingle_words < 1:
        raise ValueError(
            f"k must be at least 2 and shingle_words at least 1, not {k} and {shingle_words}"
        )

    def hash_shingles(words: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(words) - shingle_words + 1, F.lit(1))
        )
        hashes = F.transform(
            starts, lambda start: F.xxhash64(F.slice(words, start, shingle_words))
        )
        return F.when(F.size(words) > 0, hashes).otherwise(F.array())

    words = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)
    return _bottom_k(bind(words, hash_shingles), k)


def fingerprint_documents(
    docs: DataFrame, k: int = SKETCH_SIZE, shingle_words: int = 5
) -> DataFrame:
    """Add or replace the ``sketch`` and estimated ``n_shingles`` columns, computed from ``text``.

    Rows are processed independently, so null ids and duplicate rows are preserved and empty input yields empty output.
    """
    sketched = docs.withColumn("sketch", sketch(F.col("text"), k, shingle_words))
    return sketched.withColumn(
        "n_shingles", estimate_distinct_shingles(F.col("sketch"), k)
    )


def merge(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Merge two sketches. The result equals the full text's sketch if its chunks overlap by ``shingle_words - 1`` words."""
    return _bottom_k(F.concat(left, right), k)


def merge_sketches(
    sketches: DataFrame, keys: Sequence[str], k: int = SKETCH_SIZE
) -> DataFrame:
    """Group by ``keys`` and merge the ``sketch`` column. Null keys are kept, and null sketches are treated as empty.

    Spark limits each group to its k smallest hashes before the window shuffle (for k up to the window group limit
    threshold, 1,000 by default), so each task shuffles at most k values per group regardless of group size.
    """
    hashes = sketches.select(
        F.struct(*keys).alias("key"), F.explode_outer("sketch").alias("hash")
    ).distinct()
    rank = F.row_number().over(
        Window.partitionBy("key").orderBy(F.asc_nulls_last("hash"))
    )
    smallest_hashes = hashes.withColumn("rank", rank).filter(F.col("rank") <= k)
    return (
        smallest_hashes.groupBy("key")
        .agg(F.sort_array(F.collect_list("hash")).alias("sketch"))
        .select("key.*", "sketch")
    )


def estimate_distinct_shingles(hashes: Column, k: int = SKETCH_SIZE) -> Column:
    """Return an unbiased estimate of the distinct shingle count, based on the k-th smallest hash."""
    hash_space_fraction = (F.get(hashes, k - 1).cast("double") + 2.0**63) / 2.0**64
    return F.coalesce(
        F.try_divide(F.lit(k - 1.0), hash_space_fraction), F.size(hashes).cast("double")
    )


def estimate_jaccard(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the Jaccard similarity of two shingle sets from their sketches. Return 1 if both are empty."""
    intersection_size = F.size(F.array_intersect(left, right))
    n_comparable = _count_comparable_hashes(left, right, k) + _count_comparable_hashes(
        right, left, k
    )
    return bind(
        intersection_size,
        lambda n_shared: F.coalesce(
            F.try_divide(n_shared, n_comparable - n_shared), F.lit(1.0)
        ),
    )


def estimate_containment(
    query: Column, reference: Column, k: int = SKETCH_SIZE
) -> Column:
    """Estimate the fraction of shingles in ``query`` that also occur in ``reference``. Return 1 if ``query`` is empty.

    Return null if the reference text is so much larger that its k-th hash is below every query hash.
    """
    containment = F.try_divide(
        F.size(F.array_intersect(query, reference)),
        _count_comparable_hashes(query, reference, k),
    )
    return F.when(F.size(query) == 0, 1.0).otherwise(containment)


def _bottom_k(hashes: Column, k: int) -> Column:
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, k)


def _count_comparable_hashes(hashes: Column, other: Column, k: int) -> Column:
    """Count the hashes small enough that the ``other`` sketch would include them if they occurred in its text."""
    max_hash = F.coalesce(F.get(other, k - 1), F.lit(_MAX_HASH))
    return bind(
        max_hash, lambda limit: F.size(F.filter(hashes, lambda value: value <= limit))
    )
