"""Task-local operations on word shingle sets: MinHash sketching and all-pairs comparison of small groups."""

import numpy as np
import pyarrow as pa
import xxhash

from shelfcast.llm.arrays import (
    binary_array,
    extend_hash,
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
)
from shelfcast.llm.words import Words, text_slices

SKETCH_TYPE = "n_shingles bigint, digest binary, signature binary"

_MATRIX_CELLS = 1 << 22


def shingle_sets(
    texts: pa.Array | pa.ChunkedArray, shingle_size: int
) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct ``shingle_size``-word shingles, with A-Z lowercased.

    A text shorter than ``shingle_size`` words yields one shingle, and a text with no words yields none.
    """
    sets = []
    for row_slice in text_slices(texts):
        words = Words(texts[row_slice])
        padding = np.where(
            words.counts > 0, np.maximum(shingle_size - words.counts, 0), 0
        )
        word_hashes = np.insert(
            words.hashes(lower=True), np.repeat(words.offsets[1:], padding), 0
        )
        counts = np.maximum(words.counts + padding - shingle_size + 1, 0)
        starts = concat_ranges(lengths_to_offsets(words.counts + padding)[:-1], counts)
        hashes = np.zeros(len(starts), np.uint64)
        for i in range(shingle_size):
            hashes = extend_hash(hashes, word_hashes[i:][starts])
        hashes = mix64(hashes)
        offsets = lengths_to_offsets(counts)
        for text_hashes in np.split(hashes, offsets[1:-1]):
            text_hashes.sort()
        unique_indices = run_offsets(hashes, parent_indices(offsets))[:-1]
        sets.extend(
            np.split(
                hashes[unique_indices], np.searchsorted(unique_indices, offsets[1:-1])
            )
        )
    return sets


def sketch(sets: list[np.ndarray], n_permutations: int, seed: int) -> pa.StructArray:
    """Compute each set's size, 128-bit digest and MinHash signature (16 bits of the minimum per permutation)."""
    sizes = np.fromiter(map(len, sets), np.int64)
    elements = np.concatenate(sets).astype(np.uint32)
    starts = lengths_to_offsets(sizes)[:-1][sizes > 0]
    multipliers = (
        np.random.default_rng(seed).integers(
            1 << 32, size=n_permutations, dtype=np.uint32
        )
        | 1
    )
    permuted = np.empty_like(elements)
    minima = [
        np.minimum.reduceat(np.multiply(elements, factor, out=permuted), starts)
        for factor in multipliers
    ]
    signatures = np.zeros((len(sets), n_permutations), np.uint16)
    signatures[sizes > 0] = np.stack(minima, axis=1)
    digests = pa.array(
        [xxhash.xxh3_128_digest(shingles) for shingles in sets], pa.binary()
    )
    fields = [
        sizes,
        digests,
        binary_array(signatures.ravel(), np.arange(len(sets) + 1) * n_permutations),
    ]
    return pa.StructArray.from_arrays(fields, ["n_shingles", "digest", "signature"])


def similar_pairs(sets: list[np.ndarray], min_percent: int) -> np.ndarray:
    """Return a boolean matrix of pairs with at least ``min_percent`` Jaccard similarity. Sets must be non-empty."""
    sizes = np.fromiter(map(len, sets), np.int64)
    elements = np.concatenate(sets)
    order = np.argsort(elements)
    frequencies = np.diff(run_offsets(elements[order]))
    # Elements unique to one set add nothing to any intersection, and elements common to all sets add one to each.
    is_informative = (frequencies > 1) & (frequencies < len(sets))
    set_indices = parent_indices(lengths_to_offsets(sizes))[
        order[np.repeat(is_informative, frequencies)]
    ]
    offsets = lengths_to_offsets(frequencies[is_informative])
    intersections = np.full(
        (len(sets), len(sets)), np.count_nonzero(frequencies == len(sets)), np.float64
    )
    chunk_size = max(_MATRIX_CELLS // len(sets), 1)
    for start in range(0, len(offsets) - 1, chunk_size):
        chunk_offsets = offsets[start : start + chunk_size + 1]
        incidence = np.zeros((len(sets), len(chunk_offsets) - 1), np.float32)
        incidence[
            set_indices[chunk_offsets[0] : chunk_offsets[-1]],
            parent_indices(chunk_offsets),
        ] = 1
        intersections += incidence @ incidence.T
    intersections *= 100 + min_percent
    return intersections >= np.add.outer(min_percent * sizes, min_percent * sizes)


def label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each row of a symmetric adjacency matrix with the smallest row index in its connected component."""
    labels = np.full(len(adjacency), -1)
    for root in range(len(adjacency)):
        frontier = [root] if labels[root] < 0 else []
        while len(frontier):
            labels[frontier] = root
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (labels < 0))
    return labels
