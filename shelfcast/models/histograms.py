"""Executor-side training code: bin a partition's rows and aggregate their residuals by node and bin.

The bin indices of several features are bit-packed into one word. A single pass sums the residuals by word value, and
each feature's histogram is then computed by marginalizing this small joint histogram.

This module is pickled by value for the executors, so it must not import anything from the package.
"""

import gc
import inspect
import socket
import traceback
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import suppress
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa

PACKED_SCHEMA = "rows int, words binary, residuals binary, draws binary"

# The bit field that holds each feature's bin index: (word index, bit offset, bit width).
Layout = Sequence[tuple[int, int, int]]
# Packed words (words x rows), residuals, and row hashes (empty unless row subsampling is enabled).
Block = tuple[np.ndarray, np.ndarray, np.ndarray]
# A split: (slot, feature, threshold, right slot). Rows whose feature bin exceeds the threshold move to the right slot.
Move = tuple[int, int, int, int]

# Sized so that a block's masks and a word's joint histogram fit in the CPU cache.
_BLOCK_ROWS, _WORD_BITS = 120_000, 12
_MANY_OBJECTS = 10_000
_KEPT_BYTES = 30 << 20


def build_layout(edges: Sequence[np.ndarray]) -> Layout:
    """Assign each feature a bit field in a word, using first-fit decreasing by bit width."""
    widths = [max(len(thresholds).bit_length(), 1) for thresholds in edges]
    used_bits, bit_fields = [0] * len(edges), {}
    for feature, bits in sorted(enumerate(widths), key=lambda pair: -pair[1]):
        word = next(
            word
            for word, used in enumerate(used_bits)
            if not used or used + bits <= _WORD_BITS
        )
        bit_fields[feature] = word, used_bits[word], bits
        used_bits[word] += bits
    return [bit_fields[feature] for feature in range(len(edges))]


def pack(
    edges: Sequence[np.ndarray],
    layout: Layout,
    unit: float,
    sampled: bool,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Bin and compress each batch into a single row. Input columns must be the features, label and row hash, in order."""
    sizes = _word_sizes(layout)
    for batch in batches:
        *features, labels, hashes = (column.to_numpy() for column in batch.columns)
        words = np.zeros((len(sizes), len(batch)), _word_type(sizes))
        for (word, shift, _), thresholds, values in zip(
            layout, edges, features, strict=True
        ):
            words[word] |= (
                np.searchsorted(thresholds, values).astype(words.dtype) << shift
            )
        arrays = {
            "words": words,
            "residuals": np.rint(labels / unit) * unit,
            "draws": (hashes if sampled else hashes[:0]).astype(np.uint32),
        }
        packed = {
            name: [pa.compress(array.tobytes(), "zstd", asbytes=True)]
            for name, array in arrays.items()
        }
        yield pa.record_batch({"rows": pa.array([len(batch)], pa.int32()), **packed})


def unpack(
    layout: Layout, sampled: bool, packed: Iterable[Sequence]
) -> Iterator[Block]:
    """Decompress the output of ``pack`` and concatenate it into blocks."""

    def decode(data: bytes, dtype: np.dtype, size: int) -> np.ndarray:
        return np.frombuffer(
            pa.decompress(data, size * np.dtype(dtype).itemsize, "zstd"), dtype
        )

    sizes = _word_sizes(layout)
    buffer = []
    buffered_rows = 0
    for num_rows, words, residuals, hashes in packed:
        words = decode(words, _word_type(sizes), len(sizes) * num_rows).reshape(
            len(sizes), num_rows
        )
        buffer.append(
            (
                words,
                decode(residuals, np.float64, num_rows),
                decode(hashes, np.uint32, num_rows * sampled),
            )
        )
        buffered_rows += num_rows
        if buffered_rows >= _BLOCK_ROWS:
            yield _concat_parts(buffer)
            buffer, buffered_rows = [], 0
    if buffered_rows:
        yield _concat_parts(buffer)


def sum_by_bin(
    layout: Layout,
    moves: Sequence[Move],
    wanted: Sequence[int],
    sample: tuple[int, int] | None,
    blocks: Iterable[Block],
) -> Iterator[np.ndarray]:
    """Yield residual histograms for the ``wanted`` slots, with shape (slots, features, bins).

    The real part holds the residual sum and the imaginary part the row count, so one pass over a word accumulates
    both. ``sample`` is an (odd multiplier, threshold) pair: a row is included if its hash times the multiplier,
    modulo 2**32, is below the threshold.
    """
    _prepare_worker()
    hists = np.zeros(
        (len(wanted), len(layout), max(1 << bits for *_, bits in layout)), np.complex128
    )
    slot_tags = {slot: tag for tag, slot in enumerate(wanted, 1)}
    buffers = defaultdict(list)
    for words, residuals, hashes in blocks:
        row_mask = (
            hashes * np.uint32(sample[0]) < sample[1]
            if sample
            else np.ones(len(residuals), bool)
        )
        if not moves:
            _accumulate_histograms(
                hists[0], layout, words, residuals * row_mask, row_mask
            )
            continue
        row_tags = _mark_rows_by_slot(layout, words, moves, slot_tags, row_mask)
        indices = (row_tags > 0).nonzero()[0]
        indices = indices.take(row_tags.take(indices).argsort(kind="stable"))
        bounds = (
            row_tags.take(indices)
            .searchsorted(np.arange(len(wanted) + 1, dtype=row_tags.dtype), "right")
            .tolist()
        )
        words = words.take(indices, axis=1)
        residuals = residuals.take(indices)
        for hist_index, (start, end) in enumerate(pairwise(bounds)):
            if start < end:
                # Marginalizing has a fixed cost regardless of row count, so buffer each slot's rows to amortize it.
                buffers[hist_index].append((words[:, start:end], residuals[start:end]))
                if sum(len(part) for _, part in buffers[hist_index]) >= _BLOCK_ROWS:
                    _accumulate_histograms(
                        hists[hist_index],
                        layout,
                        *_concat_parts(buffers.pop(hist_index)),
                    )
    for hist_index, parts in buffers.items():
        _accumulate_histograms(hists[hist_index], layout, *_concat_parts(parts))
    yield hists


def subtract(
    layout: Layout, moves: Sequence[Move], steps: np.ndarray, blocks: Iterable[Block]
) -> Iterator[Block]:
    """Update each row's residual by subtracting the value in ``steps`` for its leaf slot."""
    _prepare_worker()
    slot_tags = {slot: slot for *_, slot in moves}
    for words, residuals, hashes in blocks:
        slots = _mark_rows_by_slot(
            layout, words, moves, slot_tags, np.ones(len(residuals), bool)
        )
        updates = steps.take(slots.astype(np.intp))
        yield words, np.subtract(residuals, updates, out=updates), hashes


def _word_sizes(layout: Layout) -> list[int]:
    """Return the number of possible values of each packed word."""
    return list(
        {word: 1 << (shift + bits) for word, shift, bits in sorted(layout)}.values()
    )


def _word_type(sizes: Sequence[int]) -> np.dtype:
    return np.min_scalar_type(max(sizes) - 1)


def _concat_parts(parts: Sequence[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
    return tuple(np.concatenate(arrays, axis=-1) for arrays in zip(*parts, strict=True))


def _accumulate_histograms(
    hists: np.ndarray,
    layout: Layout,
    words: np.ndarray,
    residuals: np.ndarray,
    counts: np.ndarray | int = 1,
) -> None:
    row_stats = np.empty(len(residuals), np.complex128)
    row_stats.real, row_stats.imag = residuals, counts
    joint_hists = [np.zeros(size, np.complex128) for size in _word_sizes(layout)]
    for joint_hist, values in zip(joint_hists, words, strict=True):
        np.add.at(joint_hist, values.astype(np.intp), row_stats)
    for hist, (word, shift, bits) in zip(hists, layout, strict=True):
        hist[: 1 << bits] += np.einsum(
            "ijk->j", joint_hists[word].reshape(-1, 1 << bits, 1 << shift)
        )


def _mark_rows_by_slot(
    layout: Layout,
    words: np.ndarray,
    moves: Sequence[Move],
    slot_tags: Mapping[int, int],
    row_mask: np.ndarray,
) -> np.ndarray:
    """Return the 1-based tag of each row's final slot, or 0 if the slot is untagged or the row is not in ``row_mask``.

    Slot membership is stored as a bitset, so one instruction applies a split to many rows.
    """

    @cache
    def extract_bins(feature: int) -> np.ndarray:
        word, shift, bits = layout[feature]
        bit_mask = (1 << bits) - 1
        bins = (words[word] >> shift if shift else words[word]).astype(
            np.min_scalar_type(bit_mask)
        )
        bins &= bit_mask
        return bins

    @cache
    def exceeds_threshold(feature: int, threshold: int) -> np.ndarray:
        return np.packbits(extract_bins(feature) > threshold, bitorder="little")

    bitsets = {0: np.packbits(row_mask, bitorder="little")}
    for slot, feature, threshold, right_slot in moves:
        bitsets[right_slot] = bitsets[slot] & exceeds_threshold(feature, threshold)
        bitsets[slot] ^= bitsets[right_slot]
    row_tags = np.zeros(len(row_mask), np.min_scalar_type(len(slot_tags)))
    for bit in reversed(range(len(slot_tags).bit_length())):
        bit_plane = np.zeros_like(bitsets[0])
        for slot, tag in slot_tags.items():
            if tag >> bit & 1:
                bit_plane |= bitsets[slot]
        row_tags += row_tags
        row_tags |= np.unpackbits(bit_plane, count=len(row_mask), bitorder="little")
    return row_tags


def _prepare_worker() -> None:
    _exclude_modules_from_gc()
    _raise_malloc_threshold()
    _enable_tcp_nodelay()


def _raise_malloc_threshold() -> None:
    """Allocate and free a large buffer to raise glibc's dynamic mmap threshold.

    Until a larger block has been freed, glibc returns each freed block to the OS and page-faults it in again.
    """
    np.empty(_KEPT_BYTES, np.uint8)


def _exclude_modules_from_gc() -> None:
    """Freeze long-lived objects so the garbage collector skips them.

    Workers run GC after each task, and scanning the loaded modules takes longer than these tasks do.
    """
    if len(gc.get_objects()) > _MANY_OBJECTS:
        gc.collect()
        gc.freeze()


def _enable_tcp_nodelay() -> None:
    """Disable Nagle's algorithm and delayed ACKs on the socket that delivered the task to the worker.

    They delay the last bytes of a task's input and result by 40 ms each, which is longer than these tasks take.
    Unix domain sockets have no such delay.
    """
    options = [
        getattr(socket, name)
        for name in ("TCP_NODELAY", "TCP_QUICKACK")
        if hasattr(socket, name)
    ]
    for frame, _ in traceback.walk_stack(inspect.currentframe()):
        if isinstance(connection := frame.f_locals.get("sock"), socket.socket):
            with suppress(OSError):
                for option in options:
                    connection.setsockopt(socket.IPPROTO_TCP, option, 1)
            return
