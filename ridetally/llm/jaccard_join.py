"""Self-join on the Jaccard similarity of word n-grams, with Bayesian pruning of candidates.

1. Compute a shingle set and MinHash signature for each text. Deduplicate identical sets to one representative.
2. Generate candidates from representatives that share an LSH band. Evaluate each pair only in its first matching band.
3. Compare MinHash values incrementally, and prune a pair as soon as its posterior probability of reaching the
   threshold falls below the tolerance (BayesLSH-Lite; Satuluri and Parthasarathy, 2012).
4. Verify the remaining pairs on their full shingle sets, so there are no false positives.

Only candidate texts are shuffled, for step 4. Unless the caller needs the pairs themselves, oversized buckets first run
steps 3 and 4 against their hubs only (:mod:`ridetally.llm.circles`). Members linked to the same hub share a class.
Jaccard distance is a metric, so members within half the maximum distance of a hub are also linked to each other. All
unresolved pairs are compared in tiles of bounded size, at a cost linear in the number of pairs.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from enum import Enum, auto
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridetally.llm.arrays import (
    to_list_array,
    sizes_to_bounds,
    mix64,
    rebatch_by_text_bytes,
)
from ridetally.llm.circles import (
    assign_hub_tiles,
    assign_cross_cluster_tiles,
    build_hub_clusters,
    assign_all_pairs_tiles,
)
from ridetally.llm.components import connected_components
from ridetally.llm.corpus import deduplicate_by_key
from ridetally.llm.hot_keys import store_summary
from ridetally.llm.sieve import bloom_join, apply_bloom_filter, bloom_anti_join
from ridetally.llm.stages import StagedWorkspace
from ridetally.llm.tiles import (
    BLOCK_ROWS,
    CandidateTiles,
    PairFilter,
    count_bucket_blocks,
    merge_groups,
    screen_pairs,
    verify_pairs,
)
from ridetally.llm.words import SpanHashes, split_words

_HASHES_PER_STEP = 32
_TARGET_MAX_HASHES = 200
_PRECHECK_BANDS = 4
_SKETCH_SCHEMA = "doc_id long, digest binary, words long, signature binary"
_VERIFIED_SCHEMA = (
    "id long, root long, links long, partners array<long>, similarities array<double>"
)
_HUB_MATCH_SCHEMA = "id long, copies long, hub long, company long"
_ROUNDING_MARGIN = 1e-9


class _OutputMode(Enum):
    """The output a caller needs: all matching pairs, link counts per document, or class assignments only."""

    PAIRS = auto()
    COUNTS = auto()
    CLASSES = auto()


@dataclass(frozen=True)
class JoinSettings:
    """Similarity join parameters and the signature layout derived from them.

    LSH banding misses a pair exactly at ``threshold`` with probability at most ``tolerance``, and pruning drops it
    with about the same probability. The false negative rate falls quickly above the threshold.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    tolerance: float = 1e-6
    block_rows: int = BLOCK_ROWS

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1
            and 0 < self.tolerance < 1
            and min(self.shingle_words, self.block_rows) > 0
        ):
            raise ValueError(
                f"threshold must be in (0, 1], tolerance in (0, 1) and the sizes positive: {self}"
            )

    def banding(self) -> tuple[int, int]:
        """Return the band count and hashes per band, preferring the widest bands that fit the target signature size."""
        for band_width in range(8, 0, -1):
            miss_prob = 1 - self.threshold**band_width
            n_bands = (
                math.ceil(
                    math.log(self.tolerance) / math.log1p(-(self.threshold**band_width))
                )
                if miss_prob
                else 1
            )
            if n_bands * band_width <= _TARGET_MAX_HASHES:
                break
        return n_bands, band_width

    def fewest_matches(self, n_compared: int) -> int:
        """Return the minimum number of matches among ``n_compared`` hashes for a pair to survive pruning.

        Under a uniform prior, m matches out of n give a Beta(m + 1, n - m + 1) posterior for the similarity. Its mass
        at or above the threshold t equals the probability that a Binomial(n + 1, t) is at most m.
        """
        if self.threshold == 1:
            return n_compared
        posterior, trials = 0.0, n_compared + 1
        for matches in range(n_compared):
            log_prob = matches * math.log(self.threshold) + (
                trials - matches
            ) * math.log1p(-self.threshold)
            posterior += math.exp(math.log(math.comb(trials, matches)) + log_prob)
            if posterior >= self.tolerance:
                return matches
        return n_compared


@dataclass(frozen=True)
class SimilarDocuments:
    """The result of :func:`jaccard_join`.

    ``classes`` has one row per document: ``doc_id``, ``class_id`` (the smallest id in its connected component),
    ``n_links`` (the number of other matching documents, including exact duplicates) and ``representative_id`` (the
    smallest id with the same shingle set). ``pairs`` has every matching pair of representatives: ``left_id`` <
    ``right_id``, and their ``jaccard`` similarity.
    """

    classes: DataFrame
    pairs: DataFrame


def jaccard_join(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> SimilarDocuments:
    """Link documents whose word shingle sets have a Jaccard similarity at or above the threshold.

    Words are split on ASCII whitespace and not normalised; shingles are compared by 64-bit hash. A text shorter than
    one shingle is treated as a single shingle, so null, empty and blank texts are duplicates of each other. Long texts
    are not truncated. Rows with a null ``doc_id`` are dropped, the rest are deduplicated by ``doc_id``, other columns
    are ignored, and empty input yields empty results.
    """
    return _run_similarity_join(
        deduplicate_by_key(docs.select("doc_id", "text")), settings, _OutputMode.PAIRS
    )


def similarity_classes(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return the same ``classes`` as :func:`jaccard_join`, counting links without materialising the pairs."""
    return _run_similarity_join(
        deduplicate_by_key(docs.select("doc_id", "text")), settings, _OutputMode.COUNTS
    ).classes


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep the document with the smallest id in each :func:`jaccard_join` class, preserving all columns."""
    docs = deduplicate_by_key(docs)
    classes = _run_similarity_join(docs, settings, _OutputMode.CLASSES).classes
    with StagedWorkspace() as workspace:
        duplicate_ids = workspace.keep(
            classes.filter("doc_id != class_id").select("doc_id")
        )
    return bloom_anti_join(docs, duplicate_ids, "doc_id")


def _run_similarity_join(
    docs: DataFrame, settings: JoinSettings, goal: _OutputMode
) -> SimilarDocuments:
    """Run the similarity join. Only the outputs requested by ``goal`` are valid."""
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    with StagedWorkspace() as workspace:
        sketches = workspace.store(
            texts.mapInArrow(
                partial(_compute_minhash_sketches, settings), _SKETCH_SCHEMA
            )
        )
        grouped = sketches.groupBy("digest", "words", "signature")
        shingle_sets = store_summary(
            workspace,
            grouped.agg(F.min("doc_id").alias("id"), F.count("*").alias("rows")),
            "digest",
        )
        members, has_oversized_bucket = workspace.store_and_measure(
            _assign_lsh_buckets(workspace, shingle_sets.table, settings),
            F.max("blocks") > 1,
        )
        signatures = apply_bloom_filter(
            shingle_sets.table.select("id", "signature", F.col("rows").alias("copies")),
            members,
            "id",
        )

        def find_candidates(tile_assignments: DataFrame, *extra_cols: str) -> DataFrame:
            with_signatures = signatures.join(tile_assignments.hint("merge"), "id")
            screened = screen_pairs(
                with_signatures,
                partial(_build_bayesian_filter, settings),
                ["id", "copies", *extra_cols],
                "settled",
            )
            return bloom_join(texts.toDF("id", "text"), workspace.store(screened), "id")

        if has_oversized_bucket and goal is not _OutputMode.PAIRS:
            hub_candidates = find_candidates(
                assign_hub_tiles(workspace, members), "company"
            )
            hub_clusters = build_hub_clusters(
                workspace,
                verify_pairs(
                    hub_candidates,
                    partial(_find_hub_matches, settings, goal),
                    _HUB_MATCH_SCHEMA,
                ),
            )
            remaining_tiles = assign_cross_cluster_tiles(
                workspace, members, hub_clusters, settings.block_rows
            )
        else:
            hub_clusters = members.selectExpr(
                "id", "id AS hub", "rows AS together"
            ).filter(F.lit(False))
            remaining_tiles = assign_all_pairs_tiles(members)
        verified = workspace.keep(
            verify_pairs(
                find_candidates(remaining_tiles),
                partial(_verify_tiles, settings, goal),
                _VERIFIED_SCHEMA,
            )
        )
        classes = workspace.keep(
            _build_classes(
                workspace, sketches, shingle_sets.table, verified, hub_clusters
            )
        )
    pairs = verified.select(
        "id", F.inline(F.arrays_zip("partners", "similarities"))
    ).select(
        F.least("id", "partners").alias("left_id"),
        F.greatest("id", "partners").alias("right_id"),
        F.col("similarities").alias("jaccard"),
    )
    return SimilarDocuments(classes, pairs)


def _assign_lsh_buckets(
    workspace: StagedWorkspace, shingle_sets: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Return one row per shingle set and band, keeping only buckets that contain more than one set."""
    n_bands, band_width = settings.banding()
    band_values = F.substring(
        "signature", F.col("band") * 2 * band_width + 1, F.lit(2 * band_width)
    )
    members = shingle_sets.withColumn(
        "band", F.explode(F.sequence(F.lit(0), F.lit(n_bands - 1)))
    ).select("id", "words", "band", F.xxhash64("band", band_values).alias("bucket"))
    shared_buckets = store_summary(
        workspace,
        count_bucket_blocks(members, settings.block_rows).filter("rows > 1"),
        "bucket",
    )
    return shared_buckets.join(
        apply_bloom_filter(members, shared_buckets.table, "bucket")
    )


def _build_classes(
    workspace: StagedWorkspace,
    sketches: DataFrame,
    shingle_sets: DataFrame,
    verified: DataFrame,
    hub_clusters: DataFrame,
) -> DataFrame:
    """Assign classes and count links: verified matches plus hub cluster peers, or exact duplicates if unclustered."""
    edges = (
        verified.select("id", "root")
        .union(hub_clusters.select("id", "hub"))
        .toDF("a", "b")
    )
    link_counts = verified.selectExpr("id", "links", "0L AS together").union(
        hub_clusters.selectExpr("id", "0L", "together")
    )
    link_counts = link_counts.groupBy("id").agg(
        F.sum("links").alias("links"), F.max("together").alias("together")
    )
    linked_sets = link_counts.join(
        connected_components(workspace, edges).toDF("id", "class_id"), "id"
    )
    set_classes = shingle_sets.join(linked_sets, "id", "left").select(
        "digest",
        "rows",
        F.coalesce("class_id", "id").alias("class_id"),
        (F.greatest("rows", "together") - 1 + F.zeroifnull("links")).alias("n_links"),
        F.col("id").alias("representative_id"),
    )
    doc_classes = store_summary(workspace, set_classes, "digest").join(
        sketches.select("doc_id", "digest")
    )
    return doc_classes.select("doc_id", "class_id", "n_links", "representative_id")


def _shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct shingle hashes of each text."""
    words = split_words(texts)
    span_hashes = SpanHashes(words)
    word_counts = words.counts()
    shingle_hashes = span_hashes.of_all(shingle_words)
    text_hashes = span_hashes.of(words.bounds[:-1], word_counts)
    for i, (start, count) in enumerate(
        zip(words.bounds.tolist(), word_counts.tolist())
    ):
        hashes = (
            np.sort(shingle_hashes[start : start + count - shingle_words + 1])
            if count >= shingle_words
            else text_hashes[i : i + 1]
        )
        yield np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])


def _compute_minhash_sketches(
    settings: JoinSettings, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute MinHash signatures, keeping 16 bits per minimum. Each odd multiplier permutes the odd 32-bit integers."""
    multipliers = (
        mix64(np.arange(1, math.prod(settings.banding()) + 1, dtype=np.uint64)).astype(
            np.uint32
        )
        | 1
    )
    for batch in rebatch_by_text_bytes(batches):
        digests, sizes, signatures = [], [], []
        for shingles in _shingle_sets(batch["text"], settings.shingle_words):
            odd_hashes = shingles.astype(np.uint32) | 1
            minima = [
                np.outer(multipliers, odd_hashes[i : i + 1024]).min(axis=1)
                for i in range(0, len(odd_hashes), 1024)
            ]
            signatures.append((np.minimum.reduce(minima) >> 1).astype("<u2").tobytes())
            digests.append(xxhash.xxh3_128_digest(shingles.tobytes()))
            sizes.append(len(shingles))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "digest": digests,
                "words": sizes,
                "signature": signatures,
            }
        )


def _build_bayesian_filter(settings: JoinSettings, rows: pa.RecordBatch) -> PairFilter:
    n_bands, band_width = settings.banding()
    signatures = np.frombuffer(b"".join(rows["signature"].to_pylist()), "<u2").reshape(
        len(rows), -1
    )
    band_keys = signatures.reshape(-1, n_bands, band_width) @ mix64(
        np.arange(1, band_width + 1, dtype=np.uint64)
    )
    sizes, band_ids, cluster_ids = (
        rows[name].to_numpy() for name in ("words", "band", "circle")
    )
    chunks = [
        signatures[:, i : i + _HASHES_PER_STEP].copy()
        for i in range(0, n_bands * band_width, _HASHES_PER_STEP)
    ]
    match_thresholds = [
        settings.fewest_matches(int(n_compared))
        for n_compared in np.cumsum([chunk.shape[1] for chunk in chunks])
    ]

    def filter_pairs(
        left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        # Near-duplicates collide in most bands. Prechecking the first few skips the full test for nearly all repeats.
        for band, keys in enumerate(band_keys.T[:_PRECHECK_BANDS]):
            mask = (keys[left] != keys[right]) | (band_ids[left] <= band)
            left, right = left[mask], right[mask]
        mask = (
            np.minimum(sizes[left], sizes[right])
            / np.maximum(sizes[left], sizes[right])
            >= settings.threshold
        )
        mask &= cluster_ids[left] != cluster_ids[right]
        left, right, matches = left[mask], right[mask], 0
        for chunk, min_matches in zip(chunks, match_thresholds):
            matches = matches + (
                chunk.take(left, axis=0) == chunk.take(right, axis=0)
            ).sum(axis=1, dtype=np.int32)
            mask = matches >= min_matches
            left = left[mask]
            right = right[mask]
            matches = matches[mask]
        mask = (band_keys.take(left, axis=0) == band_keys.take(right, axis=0)).argmax(
            axis=1
        ) == band_ids[left]
        return left[mask], right[mask]

    return filter_pairs


def _find_hub_matches(
    settings: JoinSettings, goal: _OutputMode, tiles: CandidateTiles
) -> pa.RecordBatch:
    """Return one row per hub and member similar enough to join its cluster, including the hub itself."""
    min_similarity = (
        settings.threshold
        if goal is _OutputMode.CLASSES
        else (1 + settings.threshold) / 2 + _ROUNDING_MARGIN
    )
    shingle_sets = list(_shingle_sets(tiles.rows["text"], settings.shingle_words))
    member_indices, hub_indices = [], []
    for tile_slice, candidates in tiles:
        for hub, neighbours, similarity in _compute_similarities(
            shingle_sets[tile_slice], candidates
        ):
            member_indices.append(
                tile_slice.start
                + np.append(neighbours[similarity >= min_similarity], hub)
            )
            hub_indices.append(np.full(len(member_indices[-1]), tile_slice.start + hub))
    member_rows = tiles.rows.select(["id", "copies"]).take(
        np.concatenate(member_indices)
    )
    hub_rows = tiles.rows.select(["id", "company"]).take(np.concatenate(hub_indices))
    return pa.record_batch(
        [*member_rows.columns, *hub_rows.columns], ["id", "copies", "hub", "company"]
    )


def _verify_tiles(
    settings: JoinSettings, goal: _OutputMode, tiles: CandidateTiles
) -> pa.RecordBatch:
    """Return each matched member's links within its tile and the ``root`` of its connected component in that tile."""
    ids = tiles.rows["id"].to_numpy()
    doc_counts = tiles.rows["copies"].to_numpy()
    shingle_sets = list(_shingle_sets(tiles.rows["text"], settings.shingle_words))
    roots = ids.copy()
    link_counts = np.zeros_like(ids)
    pair_counts = np.zeros_like(ids)
    matched_ids = [np.empty(0, np.int64)]
    similarities = [np.empty(0)]
    for tile_slice, candidates in tiles:
        components = np.arange(tile_slice.stop - tile_slice.start)
        unresolved = (
            _iter_unconnected_candidates(candidates, components)
            if goal is _OutputMode.CLASSES
            else candidates
        )
        for member, neighbours, similarity in _compute_similarities(
            shingle_sets[tile_slice], unresolved
        ):
            matches = neighbours[similarity >= settings.threshold]
            link_counts[tile_slice][member] += doc_counts[tile_slice][matches].sum()
            link_counts[tile_slice][matches] += doc_counts[tile_slice][member]
            merge_groups(components, member, matches)
            if goal is _OutputMode.PAIRS:
                pair_counts[tile_slice][member] = len(matches)
                matched_ids.append(ids[tile_slice][matches])
                similarities.append(similarity[similarity >= settings.threshold])
        roots[tile_slice] = ids[tile_slice][components]
    columns = {
        "id": ids,
        "root": roots,
        "links": link_counts,
        "partners": to_list_array(np.concatenate(matched_ids), pair_counts),
        "similarities": to_list_array(np.concatenate(similarities), pair_counts),
    }
    return pa.record_batch(columns).filter(link_counts > 0)


def _iter_unconnected_candidates(
    candidates: list[tuple[int, np.ndarray]], components: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each member's candidates in other components, reflecting updates to ``components`` during iteration."""
    for member, neighbours in candidates:
        if len(unconnected := neighbours[components[neighbours] != components[member]]):
            yield member, unconnected


def _compute_similarities(
    shingle_sets: list[np.ndarray], candidates: Iterable[tuple[int, np.ndarray]]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield exact Jaccard similarities. Shingles are dictionary-encoded, so intersections are boolean mask lookups."""
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    encoded = pa.array(np.concatenate(shingle_sets)).dictionary_encode()
    codes = np.split(encoded.indices.to_numpy().astype(np.int64), np.cumsum(sizes)[:-1])
    is_present = np.zeros(len(encoded.dictionary), bool)
    for member, neighbours in candidates:
        is_present[codes[member]] = True
        hits = is_present.take(
            np.concatenate([codes[neighbour] for neighbour in neighbours.tolist()])
        )
        is_present[codes[member]] = False
        intersection_sizes = np.add.reduceat(
            hits, sizes_to_bounds(sizes[neighbours])[:-1], dtype=np.int64
        )
        yield member, neighbours, intersection_sizes / (
            sizes[member] + sizes[neighbours] - intersection_sizes
        )
