"""NumPy and Arrow helpers for tasks.

Lists of varying length are held as one flat array plus *offsets*: list ``i`` is ``flat[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """The offsets of lists with these lengths."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """For each element, the number of its list."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All ``range(start, start + length)``, one after the other."""
    offsets = lengths_to_offsets(lengths)
    numbers = np.repeat(starts - offsets[:-1], lengths)
    numbers += np.arange(offsets[-1])
    return numbers


def list_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each list; zero for an empty one."""
    filled = np.diff(offsets) > 0
    sums = np.zeros(len(filled), values.dtype)
    sums[filled] = np.add.reduceat(values, offsets[:-1][filled])
    return sums


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """The offsets of the runs of consecutive rows that agree in all columns."""
    is_edge = np.zeros(len(columns[0]) + 1, bool)
    is_edge[[0, -1]] = True
    for column in columns:
        is_edge[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_edge)


def sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Non-negative integers in ascending order, and the index that each had. Equal ones keep their order."""
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        order = np.argsort(keys, kind="stable")
        return keys[order], order
    # Sorting values that carry their index in the low bits is several times faster than argsort.
    packed = keys.astype(np.int64)
    packed <<= index_bits
    packed |= np.arange(len(keys))
    packed.sort()
    return packed >> index_bits, packed & ((1 << index_bits) - 1)


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of spans sorted by start: the offsets of the groups that overlap or touch, and where each group ends."""
    reach = np.maximum.accumulate(ends)
    is_edge = np.ones(len(starts) + 1, bool)
    is_edge[1:-1] = starts[1:] > reach[:-1]
    groups = np.flatnonzero(is_edge)
    return groups, reach[groups[1:] - 1]


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers one to one, with the finaliser of SplitMix64."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def extend_hash(hashes: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """The polynomial hashes of sequences after one more symbol. The empty sequence has the hash 0."""
    return hashes * np.uint64(0x9E3779B97F4A7C15) + symbols


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """The lists as an Arrow column."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """The bytes of each list as an Arrow column."""
    bounds = pa.array(offsets * values.itemsize, pa.int32())
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, bounds.buffers()[1], pa.py_buffer(values)]
    )


def flat_bytes(strings: pa.Array | pa.ChunkedArray) -> tuple[bytes, np.ndarray]:
    """The bytes of a text or binary column, and their offsets. Null is empty."""
    if isinstance(strings, pa.ChunkedArray):
        strings = strings.combine_chunks()
    strings = strings.cast(pa.large_binary()).fill_null(b"")
    _, bounds, data = strings.buffers()
    offsets = np.frombuffer(bounds, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def iter_complete_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Recut batches that are sorted by integer keys, so that no group is divided. Yields rows and group offsets."""
    waiting = []
    for batch in batches:
        rows = pa.Table.from_batches([*waiting, batch])
        groups = run_offsets(*(rows[key].to_numpy() for key in keys))[:-1]
        if len(groups) > 1:
            yield rows.slice(0, groups[-1]), groups
            rows = rows.slice(groups[-1])
        waiting = rows.to_batches()
    if count := sum(map(len, waiting)):
        yield pa.Table.from_batches(waiting), np.array([0, count])
