"""Random-access storage for a tokenized corpus, compressed with one Re-Pair grammar per shard.

A store is a directory containing:

- ``shards/``: Parquet files with one row per shard (a run of consecutive documents). ``rules``, ``lengths``
  (of the rule expansions) and ``symbols`` are packed integers, ``symbol_offsets`` delimits the symbols of each of
  the ``doc_ids``, and ``start`` is the shard's token offset within its ``part`` (the partition written by one task).
- ``manifest.json``: the global token offset of each partition. It is written last and acts as the commit marker.

Packed integers are unsigned 32-bit values, split into four byte planes from least to most significant and
compressed as a single Zstandard frame.
"""

import json
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate
from math import ceil

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from shelfcast.llm.arrays import binary_array, lengths_to_offsets
from shelfcast.llm.grammar import Grammar, compress
from shelfcast.llm.resources import frugal_settings
from shelfcast.llm.tokenizing import Encoder, Vocabulary
from shelfcast.llm.words import text_slices
from shelfcast.sources import filesystem

_SHARD_SCHEMA = pa.schema(
    {
        "part": pa.int32(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "symbol_offsets": pa.list_(pa.int64()),
        "terminals": pa.int32(),
        "rules": pa.binary(),
        "lengths": pa.binary(),
        "symbols": pa.binary(),
    }
)

# Rows are large, so the writer must check their size early to keep row groups (the unit of reading) small.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
}


@dataclass(frozen=True)
class StoreSettings:
    """Store settings. ``part_bytes`` and ``shard_bytes`` are the target text sizes per task and per grammar.

    ``min_pair_count`` and ``min_gain`` are the stopping criteria for compression; see ``grammar.compress``.
    """

    part_bytes: int = 96 << 20
    shard_bytes: int = 3 << 20
    min_pair_count: int = 4
    min_gain: float = 0.05


def write_token_store(
    documents_df: DataFrame,
    path: str,
    vocabulary: Vocabulary,
    settings: StoreSettings = StoreSettings(),
    order: Sequence[Column] = (),
) -> None:
    """Tokenize each ``text`` without truncation, append the end-of-document id, and write the ids to a new directory.

    Documents are sorted ascending by ``order`` (for example, their positions in a data mixture), then by ``doc_id``.

    Null texts are treated as empty and null ids sort first. Rows with duplicate ids are all stored, ordered by text.
    Other columns are ignored. A document is never split across shards, and empty input produces an empty store.
    """
    spark = documents_df.sparkSession
    keys = [*(f"key_{i}" for i in range(len(order))), "doc_id"]
    df = documents_df.select(*order, F.col("doc_id").cast("bigint"), "text").toDF(
        *keys, "text"
    )
    total_bytes = df.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    min_parts = min(
        spark.sparkContext.defaultParallelism, ceil(total_bytes / settings.shard_bytes)
    )
    num_parts = max(min_parts, ceil(total_bytes / settings.part_bytes))
    # Range bounds are sampled and sent to all tasks, so use only a prefix of the text to keep them small.
    sorted_df = df.repartitionByRange(
        num_parts, *keys, F.left("text", F.lit(64))
    ).sortWithinPartitions(*df.columns)
    encode = partial(_encode_shards, vocabulary, settings)
    shards_df = sorted_df.select("doc_id", "text").mapInArrow(
        encode, from_arrow_schema(_SHARD_SCHEMA)
    )
    with frugal_settings(spark):
        shards_df.write.options(**_PARQUET_OPTIONS).parquet(f"{path}/shards")

    totals = dict(
        _read_shards(spark, path).groupBy("part").agg(F.sum("n_tokens")).collect()
    )
    part_starts = list(
        accumulate(
            (totals.get(part, 0) for part in range(max(totals, default=0) + 1)),
            initial=0,
        )
    )
    manifest = {"end_id": vocabulary.end_id, "part_starts": part_starts}
    filesystem.write_text(spark, f"{path}/manifest.json", json.dumps(manifest))


def written_order(documents_df: DataFrame) -> list[Column]:
    """Return ``order`` columns that restore a Parquet table's write order, which Spark does not preserve on read.

    The list is empty if the DataFrame is not backed by Parquet files.
    """
    try:
        metadata = documents_df.metadataColumn("_metadata")
        # Sort by length first: the task number in a file name exceeds its five-digit padding in large tables.
        order = [
            F.length(metadata["file_name"]),
            metadata["file_name"],
            metadata["row_index"],
        ]
        documents_df.select(*order)
    except AnalysisException:
        return []
    return order


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` is binary: little-endian unsigned 32-bit integers, the layout that a training loop memory-maps.
    """
    decode = partial(_decode_documents, _read_part_starts(spark, path))
    return _read_shards(spark, path).mapInArrow(
        decode, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def read_token_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> DataFrame:
    """Read the token range ``[start, stop)`` as one row of ``start`` and ``ids`` per overlapping shard.

    Other shards are pruned, and only the symbols inside the range are expanded.
    """
    part_starts = _read_part_starts(spark, path)
    first = max(bisect_right(part_starts, start) - 1, 0)
    last = max(bisect_left(part_starts, stop) - 1, 0)
    start_filter = (F.col("part") > first) | (
        F.col("start") + F.col("n_tokens") > start - part_starts[first]
    )
    stop_filter = (F.col("part") < last) | (F.col("start") < stop - part_starts[last])
    shards_df = _read_shards(spark, path).where(
        F.col("part").between(first, last) & start_filter & stop_filter
    )
    return shards_df.mapInArrow(
        partial(_decode_range, part_starts, start, stop), "start bigint, ids binary"
    )


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(from_arrow_schema(_SHARD_SCHEMA)).parquet(f"{path}/shards")


def _read_part_starts(spark: SparkSession, path: str) -> list[int]:
    manifest = filesystem.read_text(spark, f"{path}/manifest.json")
    if not manifest:
        raise FileNotFoundError(f"There is no complete token store in {path}")
    return json.loads(manifest)["part_starts"]


def _encode_shards(
    vocabulary: Vocabulary, settings: StoreSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder, start = Encoder(vocabulary), 0
    for batch in batches:
        for row_slice in text_slices(batch["text"], settings.shard_bytes):
            ids, offsets = encoder.encode(batch["text"][row_slice])
            grammar, symbols, symbol_offsets = compress(
                ids, offsets, settings.min_pair_count, settings.min_gain
            )
            shard = {
                "part": TaskContext.get().partitionId(),
                "start": start,
                "n_tokens": len(ids),
                "doc_ids": batch["doc_id"][row_slice].to_pylist(),
                "symbol_offsets": symbol_offsets,
                "terminals": grammar.terminals,
                "rules": _pack(grammar.rules),
                "lengths": _pack(grammar.lengths),
                "symbols": _pack(symbols),
            }
            yield pa.RecordBatch.from_pylist([shard], _SHARD_SCHEMA)
            start += len(ids)


def _decode_documents(
    part_starts: list[int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard, grammar, symbols in _open_shards(batches):
        offsets = lengths_to_offsets(grammar.length_of(symbols))[
            shard["symbol_offsets"]
        ]
        yield pa.record_batch(
            {
                "doc_id": pa.array(shard["doc_ids"], pa.int64()),
                "start": part_starts[shard["part"]] + shard["start"] + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": binary_array(grammar.expand(symbols), offsets),
            }
        )


def _decode_range(
    part_starts: list[int], start: int, stop: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard, grammar, symbols in _open_shards(batches):
        shard_start = part_starts[shard["part"]] + shard["start"]
        ids = grammar.extract(symbols, max(start - shard_start, 0), stop - shard_start)
        yield pa.record_batch(
            {"start": [max(start, shard_start)], "ids": [ids.tobytes()]}
        )


def _open_shards(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, Grammar, np.ndarray]]:
    for batch in batches:
        for row_index in range(len(batch)):
            (shard,) = batch.slice(row_index, 1).to_pylist()
            grammar = Grammar(
                shard["terminals"],
                _unpack(shard["rules"]).reshape(-1, 2),
                _unpack(shard["lengths"]),
            )
            yield shard, grammar, _unpack(shard["symbols"])


def _pack(values: np.ndarray) -> bytes:
    byte_planes = values.astype("<u4").reshape(-1, 1).view(np.uint8).T
    return zstandard.compress(np.ascontiguousarray(byte_planes).tobytes(), level=1)


def _unpack(packed: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(4, -1)
    return np.stack(list(byte_planes), axis=1).ravel().view("<u4").astype(np.int64)
