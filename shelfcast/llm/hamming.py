"""Learned binary quantisation of vectors, and multi-index hashing for Hamming search within a shard."""

from dataclasses import dataclass, replace
from math import ceil
from statistics import NormalDist

import numpy as np

from shelfcast.llm.arrays import lengths_to_offsets, concat_ranges

_ROTATION_STEPS = 15
_CALIBRATION_QUERIES = 256
_ROWS_FOR_WIDE_SUBSTRINGS = 4096


@dataclass(frozen=True)
class BinaryQuantiser:
    """Encodes unit vectors by centring them, applying ``projection`` and packing the sign bits into bytes.

    Two codes differ in about ``angle / pi`` of their bits. ``slack`` is the search margin above that expected
    distance, in standard deviations.
    """

    mean: np.ndarray
    projection: np.ndarray
    slack: float

    @property
    def bits(self) -> int:
        """The code length in bits."""
        return self.projection.shape[1]

    def encode(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the packed binary codes, one row of bytes per vector."""
        return np.packbits((unit_vectors - self.mean) @ self.projection > 0, axis=1)

    def expected_distance(
        self, unit_vectors: np.ndarray, cosines: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the mean and standard deviation of each vector's Hamming distance at the given cosine similarity."""
        chords = np.sqrt(np.maximum(2 - 2 * cosines, 0))
        norms = np.maximum(np.linalg.norm(unit_vectors - self.mean, axis=1), 1e-12)
        flip_prob = 2 * np.arcsin(np.minimum(chords / norms / 2, 1)) / np.pi
        return self.bits * flip_prob, np.sqrt(
            self.bits * flip_prob * (1 - flip_prob) + 1
        )

    def radius(self, unit_vectors: np.ndarray, cosines: np.ndarray) -> np.ndarray:
        """Return each vector's Hamming search radius for neighbours with at least the given cosine similarity."""
        mean, std = self.expected_distance(unit_vectors, cosines)
        return np.ceil(mean + self.slack * std)


def fit_quantiser(
    sample: np.ndarray, bits: int, neighbours: int, recall: float, seed: int
) -> BinaryQuantiser:
    """Fit a quantiser on a sample of unit vectors using iterative quantisation (Gong and Lazebnik 2011).

    If there are more bits than dimensions, several rotations are learned from different initialisations. The slack
    is calibrated so that the radius covers a ``recall`` fraction of the sample's brute-force nearest neighbours.
    """
    rng = np.random.default_rng(seed)
    mean = sample.mean(axis=0)
    pca_axes = np.linalg.eigh((sample - mean).T @ (sample - mean))[1][:, -bits:]
    projected = ((sample - mean) @ pca_axes).astype(np.float32)
    rotations = []
    for _ in range(ceil(bits / pca_axes.shape[1])):
        rotation = np.linalg.qr(rng.normal(size=(pca_axes.shape[1],) * 2))[0].astype(
            np.float32
        )
        for _ in range(_ROTATION_STEPS):
            u, _, vt = np.linalg.svd(projected.T @ np.sign(projected @ rotation))
            rotation = u @ vt
        rotations.append(pca_axes @ rotation)
    coder = BinaryQuantiser(
        mean, np.hstack(rotations)[:, :bits], NormalDist().inv_cdf(recall)
    )

    cosines = sample[:_CALIBRATION_QUERIES] @ sample.T
    nearest = np.argsort(-cosines, axis=1)[:, 1 : neighbours + 1]
    if not nearest.size:
        return coder
    query = np.repeat(np.arange(len(nearest)), nearest.shape[1])
    row = nearest.ravel()
    codes = coder.encode(sample)
    expected, std = coder.expected_distance(sample[query], cosines[query, row])
    min_slack = np.quantile(
        (hamming_distances(codes[query], codes[row]) - expected) / std,
        recall,
        method="higher",
    )
    return replace(coder, slack=max(coder.slack, float(min_slack)))


def hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the row-wise Hamming distances between two arrays of codes."""
    return sum(
        np.bitwise_count(word).astype(np.int16)
        for word in (left ^ right).view(np.uint64).T
    )


class MultiIndex:
    """An index with one hash table for each of the ``m`` code substrings (Norouzi, Punjani and Fleet 2012).

    By the pigeonhole principle, a code within ``m * flips + j`` bits of a query differs from it by at most ``flips``
    bits in one of the first ``j + 1`` substrings, or by fewer in another. Increasing the radius by one therefore
    only requires probing one table, for the buckets exactly ``flips`` bits away.
    """

    def __init__(self, codes: np.ndarray):
        self._substring = (
            np.uint16 if len(codes) >= _ROWS_FOR_WIDE_SUBSTRINGS else np.uint8
        )
        keys = np.arange(np.iinfo(self._substring).max + 1)
        self._rings = [
            keys[np.bitwise_count(keys) == flips]
            for flips in range(np.iinfo(self._substring).bits + 1)
        ]
        self._tables = []
        for substrings in codes.view(self._substring).T:
            sizes = np.bincount(substrings, minlength=len(keys))
            self._tables.append(
                (
                    sizes > 0,
                    sizes,
                    lengths_to_offsets(sizes),
                    np.argsort(substrings, kind="stable"),
                )
            )

    def probe(
        self, query_codes: np.ndarray, radius: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate (query, row) index pairs. Probing radii 0 to ``radius`` finds every code within it."""
        flips, table_idx = divmod(radius, len(self._tables))
        is_occupied, sizes, starts, rows = self._tables[table_idx]
        keys = (
            query_codes.view(self._substring)[:, table_idx, None] ^ self._rings[flips]
        ).ravel()
        hits = np.flatnonzero(is_occupied[keys])
        keys = keys[hits]
        return (
            np.repeat(hits // len(self._rings[flips]), sizes[keys]),
            rows[concat_ranges(starts[keys], sizes[keys])],
        )
