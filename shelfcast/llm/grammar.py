"""Re-Pair compression (Larsson and Moffat 2000) of one shard of token ids.

Frequent pairs of adjacent symbols are repeatedly replaced with new symbols. Each pass replaces many
pairs at once; where two overlap, the more frequent takes priority, as in the sequential algorithm.
"""

from dataclasses import dataclass

import numpy as np

from shelfcast.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    sort_with_indices,
)


@dataclass(frozen=True)
class Grammar:
    """A Re-Pair grammar. Symbols below ``terminals`` are token ids. Symbol ``terminals + i`` expands to the pair
    ``rules[i]``, and to ``lengths[i]`` token ids when fully expanded.
    """

    terminals: int
    rules: np.ndarray
    lengths: np.ndarray

    def length_of(self, symbols: np.ndarray) -> np.ndarray:
        """Return the number of token ids each symbol expands to."""
        return np.append(1, self.lengths)[
            np.maximum(symbols.astype(np.int64) - (self.terminals - 1), 0)
        ]

    def expand(self, symbols: np.ndarray) -> np.ndarray:
        """Expand symbols into token ids. Each distinct symbol is expanded once and then copied."""
        used = np.zeros(self.terminals + len(self.rules), bool)
        used[symbols] = True
        lengths = self.length_of(np.arange(len(used)))
        starts = lengths_to_offsets(lengths * used)
        expansions = np.empty(starts[-1], "<u4")
        pending = np.flatnonzero(used)
        positions = starts[pending]
        while len(pending):
            is_terminal = pending < self.terminals
            expansions[positions[is_terminal]] = pending[is_terminal]
            (left, right), positions = (
                self.rules[pending[~is_terminal] - self.terminals].T,
                positions[~is_terminal],
            )
            pending = np.concatenate([left, right])
            positions = np.concatenate([positions, positions + lengths[left]])
        return expansions[concat_ranges(starts[symbols], lengths[symbols])]

    def extract(self, symbols: np.ndarray, start: int, stop: int) -> np.ndarray:
        """Return ``expand(symbols)[start:stop]``, expanding only the symbols that overlap that range."""
        offsets = lengths_to_offsets(self.length_of(symbols))
        first = np.searchsorted(offsets, start, "right") - 1
        last = np.searchsorted(offsets, stop)
        return self.expand(symbols[first:last])[
            start - offsets[first] : stop - offsets[first]
        ]


def compress(
    ids: np.ndarray, offsets: np.ndarray, min_count: int, min_gain: float
) -> tuple[Grammar, np.ndarray, np.ndarray]:
    """Compress non-empty documents and return the grammar, the compressed symbols and their document offsets.

    A pair becomes a rule if it can be replaced at least ``min_count`` times. Rules never cross document boundaries.
    Stops after the first pass that shortens the sequence by a fraction of ``min_gain`` or less.
    """
    n_terminals = int(ids.max(initial=0)) + 1
    symbols = ids.astype(np.int32)
    lengths = np.ones(n_terminals, np.int64)
    rules = []
    while True:
        prev_length = len(symbols)
        alphabet_size = len(lengths)
        pairs = symbols[:-1].astype(np.int64) * alphabet_size + symbols[1:]
        positions = _find_replacement_positions(pairs, offsets[1:-1] - 1, min_count)
        candidates, order = sort_with_indices(pairs[positions])
        runs = run_offsets(candidates)
        counts = np.diff(runs)
        is_frequent = counts >= min_count
        rules.append(
            np.stack(
                np.divmod(candidates[runs[:-1][is_frequent]], alphabet_size), axis=1
            )
        )
        lengths = np.concatenate([lengths, lengths[rules[-1]].sum(axis=1)])

        positions = positions[order[np.repeat(is_frequent, counts)]]
        symbols[positions] = np.repeat(
            np.arange(alphabet_size, len(lengths)), counts[is_frequent]
        )
        keep_mask = np.ones(prev_length, bool)
        keep_mask[positions + 1] = False
        keep_idx = np.flatnonzero(keep_mask)
        symbols = symbols[keep_idx]
        offsets = np.searchsorted(keep_idx, offsets)
        if len(positions) <= min_gain * prev_length:
            return (
                Grammar(n_terminals, np.concatenate(rules), lengths[n_terminals:]),
                symbols,
                offsets,
            )


def _find_replacement_positions(
    pairs: np.ndarray, document_boundaries: np.ndarray, min_count: int
) -> np.ndarray:
    """Return the positions of frequent pairs that do not overlap a more frequent pair.

    In a run of ties, such as ``aaaa``, every other position is selected.
    """
    sorted_pairs, order = sort_with_indices(pairs)
    counts = np.diff(run_offsets(sorted_pairs))
    padded = np.zeros(len(pairs) + 2, np.int32)
    frequency = padded[1:-1]
    frequency[order] = np.repeat(counts.astype(np.int32), counts)
    frequency[document_boundaries] = 0
    peaks = np.flatnonzero(
        (frequency >= min_count)
        & (frequency >= padded[:-2])
        & (frequency >= padded[2:])
    )
    runs = run_offsets(peaks - np.arange(len(peaks)))
    return peaks[(peaks - np.repeat(peaks[runs[:-1]], np.diff(runs))) & 1 == 0]
