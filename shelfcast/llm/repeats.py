"""Deduplicate passages that occur in an earlier document, using prefix-partitioned suffix trees.

1. Prefilter on short fingerprints (tags) to drop suffixes whose path, the first ``min_words`` words, is unique.
   The filter allows false positives but no false negatives.
2. Extend prefixes until each matches only a few of the remaining suffixes, then partition them into groups that
   fit in a task's memory.
3. Build each group's subtrees (see ``suffix_trees``). A deep internal node is a repeat, and its leaves outside
   the earliest document are later occurrences.
4. Merge overlapping occurrences within each document into maximal repeated spans and remove them.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from math import ceil

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.arrays import extend_hash, mix64, parent_indices, sort_with_indices
from shelfcast.llm.expressions import compact_document_key
from shelfcast.llm.packets import PACKET_SCHEMA, PacketRouter
from shelfcast.llm.resources import frugal_settings
from shelfcast.llm.suffix_trees import PrefixPlan, deep_nodes, extend_prefixes
from shelfcast.llm.word_spans import (
    WordPositions,
    extract_spans,
    covered_spans,
    remove_spans,
)
from shelfcast.llm.words import Words, text_slices
from shelfcast.operators.lookup import join_lookup, temp_column_name
from shelfcast.sources.scratch import materialize, stores_only_result

_BYTES_PER_WORD = 6
_PREFILTER_SLICE_BYTES = 3 << 20
_PATH_SLICE_BYTES = 1 << 20
_SUBTREES_PER_GROUP = 8
_SAMPLES_PER_SUBTREE = 64


@dataclass(frozen=True)
class RepeatSettings:
    """``min_words`` is the minimum repeat length. The other settings limit memory use without affecting the result.

    A task prefilters about ``sieve_suffixes`` suffixes at a time and builds trees over about ``group_suffixes``.
    The prefix plan shared by all tasks extends at most the ``max_prefixes`` most frequent prefixes. Each shuffle
    sends a task's suffixes to at most ``fan_out`` destinations.
    """

    min_words: int = 13
    sieve_suffixes: int = 2_000_000
    group_suffixes: int = 400_000
    max_prefixes: int = 2_000_000
    fan_out: int = 1024


def remove_repeats(
    documents: DataFrame, settings: RepeatSettings = RepeatSettings()
) -> DataFrame:
    """Remove every run of ``min_words`` consecutive words that also occurs in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared without normalization, always against the original input. Adds
    ``removed`` (spans of zero-based word offsets, end exclusive), ``n_words``, ``n_removed`` and ``kept_text``,
    which omits each span and its trailing whitespace but is otherwise unchanged.

    Null text has no words and yields an empty ``kept_text``. Rows with the same id are not deduplicated against each
    other, and rows with a null id are excluded from matching. Repeats within a document are kept. All rows are
    returned with their other columns, regardless of text length; empty input yields no rows.
    """
    result_col = temp_column_name()
    with frugal_settings(documents.sparkSession):
        key = compact_document_key(documents)
        spans = _find_repeated_spans(documents, key, settings).withColumnRenamed(
            "spans", "removed"
        )
    return (
        join_lookup(documents, spans, key, "left")
        .withColumn("removed", F.coalesce("removed", F.array()))
        .withColumn(result_col, remove_spans("text", "removed"))
        .withColumns(
            {name: F.col(result_col)[name] for name in ("n_words", "n_removed")}
        )
        .withColumn("kept_text", F.col(result_col)["kept"].cast("string"))
        .drop(result_col)
    )


@stores_only_result
def _find_repeated_spans(
    documents: DataFrame, key: dict[str, Column], settings: RepeatSettings
) -> DataFrame:
    depth = settings.min_words
    candidates = _prefilter_spans(
        documents.select(F.col("doc_id").cast("bigint"), "text").dropna(), key, settings
    )
    n_suffixes = (
        candidates.agg(F.sum(F.col("end") - F.col("start") - depth + 1)).first()[0] or 1
    )
    plan, has_hot_paths = _plan_prefixes(candidates, settings)
    min_doc_ids = _min_doc_ids_for_hot_paths(
        candidates if has_hot_paths else candidates.limit(0), plan, depth
    )

    # Sort identical spans together so that their packets compress much better.
    clustered = candidates.repartitionByRange(
        F.left("text", F.lit(64)), "doc_id"
    ).sortWithinPartitions("text")
    group_router = PacketRouter(
        ceil(n_suffixes / settings.group_suffixes), settings.fan_out
    )
    document_router = PacketRouter(
        ceil(n_suffixes / settings.sieve_suffixes), settings.fan_out
    )
    packets = clustered.mapInArrow(
        partial(_partition_suffixes, depth, plan, min_doc_ids, group_router),
        PACKET_SCHEMA,
    )
    duplicates = group_router.deliver(
        packets, partial(_find_later_occurrences, document_router), PACKET_SCHEMA
    )
    return covered_spans(duplicates, document_router, depth)


@stores_only_result
def _prefilter_spans(
    documents: DataFrame, key: dict[str, Column], settings: RepeatSettings
) -> DataFrame:
    """Return the ``text`` and word offsets (``start``, ``end``) of spans that may contain a duplicate path."""
    total_bytes = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    router = PacketRouter(
        ceil(total_bytes / _BYTES_PER_WORD / settings.sieve_suffixes), settings.fan_out
    )
    keyed = documents.withColumns(key)
    # A tag's target depends on the neighbouring texts, so a retried task must see the rows in the same order.
    sorted_documents = keyed.sortWithinPartitions(*key)
    tags = sorted_documents.mapInArrow(
        partial(_partition_tags, settings.min_words, router), PACKET_SCHEMA
    )
    candidate_positions = router.deliver(
        tags, partial(_find_duplicate_tags, router), PACKET_SCHEMA
    )
    spans = materialize(covered_spans(candidate_positions, router, settings.min_words))
    return extract_spans(join_lookup(keyed, spans, list(key)))


def _iter_suffixes(
    batches: Iterator[pa.RecordBatch], depth: int, slice_bytes: int
) -> Iterator[tuple[np.ndarray, np.ndarray, WordPositions]]:
    """Yield, per chunk of texts, the path at each word and the start indices and positions of the complete paths."""
    for batch in batches:
        for chunk in (
            batch[row_slice] for row_slice in text_slices(batch["text"], slice_bytes)
        ):
            words = Words(chunk["text"])
            row_indices, starts = words.windows(depth)
            if len(starts):
                base_offsets = words.offsets[:-1] - (
                    chunk["start"].to_numpy() if "start" in chunk.schema.names else 0
                )
                keys = [
                    chunk[name].to_numpy()[row_indices]
                    for name in ("doc_id", "text_key")
                ]
                yield sliding_window_view(words.hashes(), depth), starts, WordPositions(
                    *keys, np.int32(starts - base_offsets[row_indices])
                )


def _fingerprints(paths: np.ndarray) -> np.ndarray:
    return mix64(reduce(extend_hash, paths.T))


def _partition_tags(
    depth: int, route: PacketRouter, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for paths, starts, positions in _iter_suffixes(
        batches, depth, _PREFILTER_SLICE_BYTES
    ):
        hashes = _fingerprints(paths)[starts]
        # Two copies suffice to detect a duplicate. Spread the rest across buckets with tag 0, which always passes.
        _, order = sort_with_indices(hashes >> 32)
        sorted_hashes = hashes[order]
        # Only the high bits are sorted, so a different path can fall between two copies.
        extra_copies = order[2:][
            (sorted_hashes[2:] == sorted_hashes[1:-1])
            & (sorted_hashes[2:] == sorted_hashes[:-2])
        ]
        hashes[extra_copies] = positions.select(extra_copies).hashes() << 32
        yield route.pack(hashes, hashes.astype(np.uint32), *positions)


def _find_duplicate_tags(
    route: PacketRouter, tags: bytearray, *places: bytearray
) -> pa.RecordBatch:
    sorted_tags, order = sort_with_indices(np.frombuffer(tags, np.uint32))
    duplicate_indices = np.flatnonzero(sorted_tags[1:] == sorted_tags[:-1])
    is_candidate = np.frombuffer(tags, np.uint32) == 0
    is_candidate[order[duplicate_indices]] = is_candidate[
        order[duplicate_indices + 1]
    ] = True
    return (
        WordPositions.from_buffers(*places).select(is_candidate).pack_by_document(route)
    )


def _plan_prefixes(
    candidates: DataFrame, settings: RepeatSettings
) -> tuple[PrefixPlan, bool]:
    """Return the prefix plan and whether any full path is hot. Sizes subtrees by sampling, like a range partitioner."""
    max_subtree_size = max(settings.group_suffixes // _SUBTREES_PER_GROUP, 1)
    stride = max(max_subtree_size // _SAMPLES_PER_SUBTREE, 1)
    samples = candidates.mapInArrow(
        partial(_sample_prefixes, settings.min_words, stride),
        "prefix bigint, words bigint",
    )
    counts = (
        samples.groupBy("prefix", "words")
        .count()
        .filter(F.col("count") * stride > max_subtree_size)
    )
    frequent = (
        counts.orderBy(F.desc("count"), "words").limit(settings.max_prefixes).toArrow()
    )
    plan = PrefixPlan(np.sort(frequent["prefix"].to_numpy().view(np.uint64)))
    return plan, settings.min_words in frequent["words"].to_numpy()


def _sample_prefixes(
    depth: int, stride: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for paths, starts, positions in _iter_suffixes(batches, depth, _PATH_SLICE_BYTES):
        sampled_paths = paths[starts[positions.hashes() % stride == 0]]
        hashes = np.zeros(len(sampled_paths), np.uint64)
        for length, word_hashes in enumerate(sampled_paths.T, 1):
            hashes = extend_prefixes(hashes, word_hashes)
            yield pa.record_batch(
                {
                    "prefix": hashes.view(np.int64),
                    "words": np.full(len(sampled_paths), length),
                }
            )


def _min_doc_ids_for_hot_paths(
    candidates: DataFrame, plan: PrefixPlan, depth: int
) -> np.ndarray:
    """Return the minimum ``doc_id`` for each hot path, i.e. each frequent prefix that is a full path."""

    def find_hot_suffixes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for paths, starts, positions in _iter_suffixes(
            batches, depth, _PATH_SLICE_BYTES
        ):
            prefixes, hot = plan.prefixes(paths[starts])
            prefix_indices = plan.frequent.searchsorted(prefixes[hot])
            yield pa.record_batch(
                {"entry": prefix_indices, "doc_id": positions.doc_id[hot]}
            )

    minima = (
        candidates.mapInArrow(find_hot_suffixes, "entry bigint, doc_id bigint")
        .groupBy("entry")
        .min("doc_id")
    )
    prefix_indices, doc_ids = (column.to_numpy() for column in minima.toArrow().columns)
    min_doc_ids = np.zeros(len(plan.frequent), np.int64)
    min_doc_ids[prefix_indices] = doc_ids
    return min_doc_ids


def _partition_suffixes(
    depth: int,
    plan: PrefixPlan,
    earliest: np.ndarray,
    route: PacketRouter,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Partition suffixes by prefix. Hot paths, too large for one group, are salted and carry their minimum doc id."""
    for paths, starts, positions in _iter_suffixes(batches, depth, _PATH_SLICE_BYTES):
        # Shuffle only 16 bits per word, and append the full path's fingerprint to resolve the resulting collisions.
        fingerprints = _fingerprints(paths)[starts]
        paths = paths[starts]
        symbols = np.hstack(
            [paths.astype(np.uint16), fingerprints[:, None].view(np.uint16)]
        )

        prefixes, hot = plan.prefixes(paths)
        min_doc_ids = positions.doc_id.copy()
        min_doc_ids[hot] = earliest[plan.frequent.searchsorted(prefixes[hot])]
        prefixes[hot] = positions.select(hot).hashes()
        yield route.pack(prefixes, symbols, min_doc_ids, *positions)


def _find_later_occurrences(
    route: PacketRouter, symbols: bytearray, known_since: bytearray, *where: bytearray
) -> pa.RecordBatch:
    positions = WordPositions.from_buffers(*where)
    min_doc_ids = np.frombuffer(known_since, np.int64)
    leaves, node_offsets = deep_nodes(
        np.frombuffer(symbols, np.uint16).reshape(len(min_doc_ids), -1)
    )
    min_doc_ids[leaves] = np.minimum.reduceat(min_doc_ids[leaves], node_offsets[:-1])[
        parent_indices(node_offsets)
    ]
    return positions.select(min_doc_ids < positions.doc_id).pack_by_document(route)
