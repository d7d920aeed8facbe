"""Shingle sets, min-max hash signatures (Ji et al., 2013), and exact set comparison within a single task.

Under a random permutation, the probability that two sets have the same minimum equals their Jaccard similarity, and the
same holds for the maximum. Keeping both gives two unbiased estimators per pass over the set. They are slightly
negatively correlated, so the signature has lower variance than a standard MinHash signature of the same length.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallyrec.llm import words

SKETCH_TYPE = pa.struct(
    {
        "n_shingles": pa.int64(),
        "fingerprint": pa.binary(),
        "buckets": pa.list_(pa.int64()),
    }
)

# Maximum number of cells per chunk of the document-by-shingle matrix.
_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity and locality-sensitive hashing (LSH) settings for near-duplicate detection.

    :param shingle_words: number of consecutive words per shingle, with A-Z lowercased. A shorter text produces one
        shingle, and a text without words produces none.
    :param threshold: minimum Jaccard similarity for two sets to be near duplicates. Compared as an exact fraction.
    :param band_rows: number of signature values per LSH band.
    :param miss_rate: probability that a pair exactly at the threshold shares no band. Determines the number of bands.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    band_rows: int = 6
    miss_rate: float = 1e-6

    def __post_init__(self):
        if (
            min(self.shingle_words, self.band_rows) < 1
            or not 0 < self.threshold <= 1
            or not 0 < self.miss_rate < 1
        ):
            raise ValueError(f"{self} is out of range")

    @property
    def bands(self) -> int:
        """Number of LSH bands. Always even, since half the bands hold minima and half hold maxima."""
        collision_prob = min(self.threshold**self.band_rows, 1 - self.miss_rate)
        return 2 * math.ceil(math.log(self.miss_rate) / math.log1p(-collision_prob) / 2)


def build_shingle_sets(texts: pa.Array, width: int) -> pa.ListArray:
    """Return each text's distinct shingles as sorted 64-bit hashes."""
    hashes, offsets = words.word_hashes(pc.ascii_lower(texts))
    lengths = np.diff(offsets)
    padding = np.where(lengths > 0, np.maximum(width - lengths, 0), 0)
    hashes = np.insert(hashes, np.repeat(offsets[1:], padding), 0)
    offsets = np.append(0, np.cumsum(lengths + padding))

    shingles, starts = words.ngram_hashes(hashes, offsets, width)
    shingles = shingles.view(np.int64)
    offsets = np.searchsorted(starts, offsets)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    unique_idx = np.flatnonzero(is_first[:-1])
    return pa.ListArray.from_arrays(
        np.searchsorted(unique_idx, offsets), shingles[unique_idx]
    )


def compute_signatures(sets: pa.ListArray, n_permutations: int) -> np.ndarray:
    """Return a matrix with one column per non-empty set: its minimum under each permutation, followed by its maxima."""
    offsets = sets.offsets.to_numpy()
    starts = offsets[:-1][np.diff(offsets) > 0]
    values = (sets.values.to_numpy() >> 32).astype(np.uint32)
    permuted = np.empty_like(values)
    signatures = np.empty((2, n_permutations, len(starts)), np.uint32)
    for seed in range(n_permutations):
        # Multiplying by an odd number permutes the 32-bit integers.
        np.multiply(
            values, np.uint32(xxhash.xxh32_intdigest(b"", seed) | 1), out=permuted
        )
        signatures[0, seed] = np.minimum.reduceat(permuted, starts)
        signatures[1, seed] = np.maximum.reduceat(permuted, starts)
    return signatures.reshape(2 * n_permutations, len(starts))


def compute_sketches(texts: pa.Array, config: SimilarityConfig) -> pa.StructArray:
    """Return each text's shingle count, a 128-bit fingerprint of its shingle set, and its LSH bucket in each band."""
    sets = build_shingle_sets(texts, config.shingle_words)
    values = sets.values.to_numpy()
    offsets = sets.offsets.to_numpy()
    sizes = np.diff(offsets).astype(np.int64)
    fingerprints = [
        xxhash.xxh3_128_digest(values[start:end])
        for start, end in pairwise(offsets.tolist())
    ]

    signatures = compute_signatures(sets, config.bands * config.band_rows // 2)
    keys = np.arange(config.bands, dtype=np.uint64)[:, None]
    for row in range(config.band_rows):
        keys = words.chain_hash(keys, signatures[row :: config.band_rows])
    end_offsets = np.cumsum(sizes > 0) * config.bands
    buckets = pa.ListArray.from_arrays(
        np.append(0, end_offsets), keys.T.ravel().view(np.int64)
    )
    return pa.StructArray.from_arrays(
        [pa.array(sizes), pa.array(fingerprints, pa.binary()), buckets],
        type=SKETCH_TYPE,
    )


def merge_labels(
    sets: pa.ListArray, labels: np.ndarray, threshold: float
) -> np.ndarray:
    """Link sets that meet the Jaccard threshold, and assign each the smallest label in its connected component."""
    sizes = pc.list_value_length(sets).to_numpy().astype(np.int64)
    set_ids = np.repeat(np.arange(len(sizes)), sizes)
    shingle_ids = sets.flatten().dictionary_encode().indices.to_numpy()
    numerator, denominator = (
        Fraction(threshold).limit_denominator(1_000_000).as_integer_ratio()
    )

    # Prune sets with too many unshared shingles to reach the threshold, such as those that collided only on boilerplate.
    is_shared = np.bincount(shingle_ids)[shingle_ids] > 1
    is_candidate = (
        denominator * np.bincount(set_ids[is_shared], minlength=len(sizes))
        >= numerator * sizes
    )
    merged = labels.copy()
    if np.count_nonzero(is_candidate) < 2:
        return merged
    shingle_mask = is_shared & is_candidate[set_ids]
    intersections = _count_intersections(
        (np.cumsum(is_candidate) - 1)[set_ids[shingle_mask]], shingle_ids[shingle_mask]
    )
    adjacency = denominator * intersections >= numerator * (
        sizes[is_candidate, None] + sizes[is_candidate] - intersections
    )

    visited = np.zeros(len(adjacency), bool)
    component_labels = labels[is_candidate]
    for root in np.argsort(component_labels):
        frontier = [root] if not visited[root] else []
        while len(frontier):
            visited[frontier], component_labels[frontier] = True, component_labels[root]
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & ~visited)
    merged[is_candidate] = component_labels
    return merged


def _count_intersections(set_ids: np.ndarray, shingle_ids: np.ndarray) -> np.ndarray:
    """Count the shingles shared by each pair of sets."""
    col_idx = (np.cumsum(np.bincount(shingle_ids) > 0) - 1)[shingle_ids]
    n_rows = set_ids.max() + 1
    n_cols = col_idx.max() + 1
    intersections = np.zeros((n_rows, n_rows), np.int64)
    chunk_size = max(_MATRIX_CELLS // n_rows, 1)
    for start in range(0, n_cols, chunk_size):
        in_chunk = (col_idx >= start) & (col_idx < start + chunk_size)
        matrix = np.zeros((n_rows, min(chunk_size, n_cols - start)), np.float32)
        matrix[set_ids[in_chunk], col_idx[in_chunk] - start] = 1
        intersections += (matrix @ matrix.T).astype(np.int64)
    return intersections
