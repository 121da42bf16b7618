"""Brute-force reference implementations of the corpus operators in plain Python, for small test inputs."""

import re
from collections import Counter, defaultdict
from collections.abc import Hashable, Iterable, Sequence
from itertools import combinations


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())


def shingles(text: str | None, size: int = 5) -> set[tuple[str, ...]]:
    tokens = words(text)
    return {
        tuple(tokens[start : start + size])
        for start in range(max(1, len(tokens) - size + 1))
    }


def jaccard(left: set, right: set) -> float:
    return len(left & right) / len(left | right)


def components(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, using union-find."""
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for left, right in edges:
        min_root, max_root = sorted([find_root(left), find_root(right)])
        parents[max_root] = min_root
    return {node: find_root(node) for node in parents}


def find_similar_pairs(
    texts: dict[int, str | None], threshold: float = 0.8, size: int = 5
) -> dict[tuple, float]:
    hashes = {
        doc_id: set(map(hash, shingles(text, size))) for doc_id, text in texts.items()
    }
    return {
        (left, right): similarity
        for left, right in combinations(sorted(hashes), 2)
        if not hashes[left].isdisjoint(hashes[right])
        and (similarity := jaccard(hashes[left], hashes[right])) >= threshold
    }


def similarity_classes(
    texts: dict[int, str | None], threshold: float = 0.8, size: int = 5
) -> list[tuple]:
    """Return (document id, cluster id, degree in the similarity graph) for each document."""
    pairs = find_similar_pairs(texts, threshold, size)
    degrees = Counter(doc_id for pair in pairs for doc_id in pair)
    return [
        (doc_id, cluster_id, degrees[doc_id])
        for doc_id, cluster_id in components(texts, pairs).items()
    ]


def edit_distances(pattern: Sequence, text: Sequence, skip_cost: int) -> list[int]:
    """Return the last row of the Levenshtein distance matrix."""
    row = [j * skip_cost for j in range(len(text) + 1)]
    for i, pattern_item in enumerate(pattern, 1):
        previous_row, row = row, [i]
        for j, text_item in enumerate(text):
            row.append(
                min(
                    previous_row[j] + (pattern_item != text_item),
                    previous_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row


def words_outside_repeats(
    texts: dict[int, str | None], size: int
) -> dict[int, list[str]]:
    tokens_by_doc = {doc_id: words(text) for doc_id, text in texts.items()}

    def get_ngrams(tokens: list[str]) -> list[str]:
        return [
            " ".join(tokens[start : start + size])
            for start in range(len(tokens) - size + 1)
        ]

    counts = Counter(
        ngram for tokens in tokens_by_doc.values() for ngram in get_ngrams(tokens)
    )
    deduplicated = {}
    for doc_id, tokens in tokens_by_doc.items():
        drop_indices = {
            i + j
            for i, ngram in enumerate(get_ngrams(tokens))
            if counts[ngram] > 1
            for j in range(size)
        }
        deduplicated[doc_id] = [
            token for index, token in enumerate(tokens) if index not in drop_indices
        ]
    return deduplicated


def mix_targets(sizes: dict, weights: dict, budget: float, max_epochs: int = 3) -> dict:
    """Allocate the budget by weight, repeatedly capping sources at ``max_epochs`` and redistributing the remainder."""
    capped: dict = {}
    while uncapped := {
        source: weight for source, weight in weights.items() if source not in capped
    }:
        remaining_budget = budget - sum(capped.values())
        shares = {
            source: remaining_budget * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        newly_capped = {
            source: max_epochs * sizes[source]
            for source in uncapped
            if shares[source] > max_epochs * sizes[source]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped
    return capped


def crc32c(message: bytes) -> int:
    crc = 0xFFFFFFFF
    for byte in message:
        crc ^= byte
        for _ in range(8):
            crc = crc >> 1 ^ (0x82F63B78 if crc & 1 else 0)
    return crc ^ 0xFFFFFFFF


def find_revisited_pages(
    payloads: dict[int, bytes], min_bytes: int = 1000
) -> dict[int, int | None]:
    """Map each duplicate page of at least ``min_bytes`` to the highest id with the same payload, and others to None."""
    page_ids = defaultdict(list)
    for page_id, payload in payloads.items():
        page_ids[payload].append(page_id)
    return {
        page_id: (
            max(page_ids[payload])
            if len(payload) >= min_bytes and page_id != max(page_ids[payload])
            else None
        )
        for page_id, payload in payloads.items()
    }
