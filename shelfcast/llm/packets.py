"""Shuffle large numbers of small records as a few compressed rows.

Each task packs all of its records for a target into one columnar row, called a packet. Shuffling packets costs
a few bytes per record, compared with dozens for one row per record.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from shelfcast.llm.arrays import lengths_to_offsets, run_offsets, sort_with_indices

PACKET_SCHEMA = "target bigint, size bigint, columns array<binary>"

_REPACKED_BYTES = 32 << 20


@dataclass(frozen=True)
class PacketRouter:
    """Hash-partitions records into ``targets`` groups.

    With millions of targets, each packet would hold a single record. To avoid this, a task fills at most
    ``fan_out`` packets, each covering a range of targets, and subsequent shuffles subdivide the ranges.
    """

    targets: int
    fan_out: int

    def pack(self, hashes: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
        """Pack records into packets, deriving each record's target from the upper 32 bits of its 64-bit hash."""
        return _pack(
            self._range_widths()[0],
            np.uint32((hashes >> 32) * self.targets >> 32),
            *columns
        )

    def deliver(
        self, packets: DataFrame, handler: Callable[..., pa.RecordBatch], schema: str
    ) -> DataFrame:
        """Group packets by target and apply ``handler`` to each group's records, passed as one buffer per column."""

        def process_group(group: pa.Table) -> pa.Table:
            return pa.table(handler(*_unpack(group)[1:]))

        for width in self._range_widths()[1:]:
            rebalanced = packets.hint("rebalance", "target").sortWithinPartitions(
                "target"
            )
            packets = rebalanced.mapInArrow(partial(_repack, width), PACKET_SCHEMA)
        return packets.groupBy("target").applyInArrow(process_group, schema)

    def _range_widths(self) -> list[int]:
        widths = [1]
        while widths[0] * self.fan_out < self.targets:
            widths.insert(0, widths[0] * self.fan_out)
        return widths


def _pack(width: int, targets: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
    compress, columns = zstandard.ZstdCompressor(level=1).compress, (targets, *columns)
    range_ids, order = sort_with_indices(targets // width)
    offsets = run_offsets(range_ids)
    packed = [
        [compress(column[order[start:stop]].tobytes()) for column in columns]
        for start, stop in pairwise(offsets)
    ]
    sizes = np.diff(offsets) * sum(column[:1].nbytes for column in columns)
    fields = {
        "target": range_ids[offsets[:-1]],
        "size": sizes,
        "columns": pa.array(packed, pa.list_(pa.binary())),
    }
    return pa.record_batch(fields)


def _unpack(packets: pa.Table | pa.RecordBatch) -> list[bytearray]:
    decompress = zstandard.ZstdDecompressor().decompress
    buffers = [bytearray() for _ in packets["columns"][0]]
    for packet in packets["columns"]:
        for buffer, compressed in zip(buffers, packet.as_py(), strict=True):
            buffer += decompress(compressed)
    return buffers


def _repack(width: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, stop in pairwise(
            run_offsets(
                lengths_to_offsets(batch["size"].to_numpy())[:-1] // _REPACKED_BYTES
            )
        ):
            targets, *buffers = _unpack(batch[start:stop])
            targets = np.frombuffer(targets, np.uint32)
            yield _pack(
                width,
                targets,
                *(
                    np.frombuffer(buf, np.uint8).reshape(len(targets), -1)
                    for buf in buffers
                )
            )
