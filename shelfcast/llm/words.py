"""Vectorized tokenization of a text column within a task, without creating a Python object per word."""

from collections.abc import Iterator
from itertools import pairwise
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from shelfcast.llm.arrays import (
    binary_array,
    flat_bytes,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)

# Space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = b" \t\n\v\f\r"

SLICE_BYTES = 2 << 20

_LOWER_CASE = bytes(range(256)).lower()


class Words:
    """Tokenized texts, where a word is a maximal run of characters not in the ASCII ``separators``.

    ``starts`` and ``ends`` are each word's byte offsets in ``data``, the concatenated texts. ``offsets`` holds the
    text boundaries as word indices, and ``text_offsets`` as byte offsets. A null text has no words. A ``punctuation``
    character that follows an ASCII letter starts a new word.
    """

    def __init__(
        self,
        texts: pa.Array | pa.ChunkedArray,
        separators: bytes = WHITE_SPACE,
        punctuation: bytes = b"",
    ):
        self.separators = separators
        self.data, self.text_offsets = flat_bytes(texts)
        in_word = ~self._is_among(separators)
        is_boundary = np.ones(len(in_word) + 1, bool)
        is_boundary[1:-1] = in_word[1:] != in_word[:-1]
        is_boundary[self.text_offsets] = True
        if punctuation:
            is_boundary[1:-1] |= (
                self._is_among(punctuation)[1:]
                & self._is_among(ascii_letters.encode())[:-1]
            )
        self.starts = np.flatnonzero(in_word & is_boundary[:-1])
        self.ends = np.flatnonzero(in_word & is_boundary[1:]) + 1
        self.offsets = np.searchsorted(self.starts, self.text_offsets)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def encode(self, lower: bool = False) -> tuple[np.ndarray, pa.BinaryArray]:
        """Dictionary-encode the words and return ``(indices, vocabulary)``. ``lower`` lowercases A-Z only."""
        word_bytes = np.frombuffer(
            self.data.translate(_LOWER_CASE if lower else None, self.separators),
            np.uint8,
        )
        encoded = binary_array(
            word_bytes, lengths_to_offsets(self.ends - self.starts)
        ).dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def hashes(self, lower: bool = False) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        indices, vocabulary = self.encode(lower)
        unique_words = vocabulary.to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, unique_words), np.uint64, len(unique_words)
        )[indices]

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of every n-gram of ``length`` words within a text."""
        ngram_counts = np.maximum(self.counts - length + 1, 0)
        return np.repeat(np.arange(len(ngram_counts)), ngram_counts), concat_ranges(
            self.offsets[:-1], ngram_counts
        )

    def _is_among(self, characters: bytes) -> np.ndarray:
        return np.frombuffer(
            self.data.translate(bytes(byte in characters for byte in range(256))), bool
        )


def text_slices(
    texts: pa.Array | pa.ChunkedArray, slice_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Return contiguous row slices of at most ``slice_bytes`` plus one text. Texts are never split."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + 1
    bounds = run_offsets(lengths_to_offsets(sizes)[:-1] // slice_bytes)
    return (slice(start, stop) for start, stop in pairwise(bounds.tolist()))
