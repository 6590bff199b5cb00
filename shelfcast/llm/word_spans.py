"""Utilities for merging word positions into spans and extracting or removing those spans from documents."""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.arrays import (
    extend_hash,
    list_array,
    list_sums,
    merge_spans,
    mix64,
    lengths_to_offsets,
    parent_indices,
    run_offsets,
)
from shelfcast.llm.packets import PacketRouter
from shelfcast.llm.words import Words, text_slices


class WordPositions(NamedTuple):
    """Word positions in the corpus, each identified by a ``document_key`` and a word index within that document."""

    doc_id: np.ndarray
    text_key: np.ndarray
    position: np.ndarray

    @classmethod
    def from_buffers(cls, *buffers: bytearray) -> Self:
        """Deserialize positions from packet buffers."""
        return cls(*map(np.frombuffer, buffers, (np.int64, np.int64, np.int32)))

    def select(self, rows: np.ndarray) -> Self:
        """Return the positions selected by ``rows``."""
        return self._make(column[rows] for column in self)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each position."""
        return mix64(
            extend_hash(self.doc_id.view(np.uint64), self.position.astype(np.uint64))
        )

    def distinct(self) -> Self:
        """Sort and deduplicate positions. They arrive in per-document runs, so only the runs need a multi-key sort."""
        runs = run_offsets(self.doc_id, self.text_key)
        order = np.lexsort((self.text_key[runs[:-1]], self.doc_id[runs[:-1]]))
        run_heads = self.select(runs[:-1][order])
        doc_offsets = run_offsets(run_heads.doc_id, run_heads.text_key)
        doc_indices = np.empty_like(order)
        doc_indices[order] = parent_indices(doc_offsets)
        packed = np.sort(np.repeat(doc_indices << 32, np.diff(runs)) | self.position)
        packed = packed[run_offsets(packed)[:-1]]
        return run_heads.select(doc_offsets[packed >> 32])._replace(
            position=packed.astype(np.int32)
        )

    def pack_by_document(self, router: PacketRouter) -> pa.RecordBatch:
        """Pack the distinct positions into packets partitioned by document, as input for ``covered_spans``."""
        positions = self.distinct()
        return router.pack(
            positions._replace(position=positions.text_key).hashes(), *positions
        )


def covered_spans(
    packets_df: DataFrame, router: PacketRouter, length: int
) -> DataFrame:
    """Merge the ``length``-word windows at each position into maximal ``spans`` per ``doc_id`` and ``text_key``."""
    schema = "doc_id bigint, text_key bigint, spans array<struct<start: int, end: int>>"
    return router.deliver(
        packets_df, partial(_merge_positions_into_spans, length), schema
    )


def extract_spans(df: DataFrame) -> DataFrame:
    """Explode ``spans`` into one row per span, with the document key and the span's ``start``, ``end`` and ``text``."""
    spans_df = df.mapInArrow(
        _extract_span_batches,
        "doc_id bigint, text_key bigint, start int, end int, text binary",
    )
    return spans_df.withColumn("text", F.col("text").cast("string"))


def remove_spans(text: Column | str, spans: Column | str) -> Column:
    """Remove the spans from a text, returning a struct of ``n_words``, ``n_removed`` and ``kept`` (remaining bytes)."""
    return F.arrow_udf(
        _remove_spans_batch, "n_words bigint, n_removed bigint, kept binary"
    )(text, spans)


def _merge_positions_into_spans(length: int, *buffers: bytearray) -> pa.RecordBatch:
    doc_id, text_key, position = WordPositions.from_buffers(*buffers).distinct()
    doc_offsets = run_offsets(doc_id, text_key)
    starts = parent_indices(doc_offsets) << 32 | position
    group_offsets, ends = merge_spans(starts, starts + length)
    spans = pa.StructArray.from_arrays(
        [position[group_offsets[:-1]], ends.astype(np.int32)], ["start", "end"]
    )
    keys = {"doc_id": doc_id[doc_offsets[:-1]], "text_key": text_key[doc_offsets[:-1]]}
    return pa.record_batch(
        {**keys, "spans": list_array(spans, group_offsets.searchsorted(doc_offsets))}
    )


def _byte_spans(words: Words, spans: pa.ListArray) -> tuple[np.ndarray, ...]:
    """Return the list offsets of ``spans`` and each span's start and end in bytes, including trailing whitespace."""
    offsets = lengths_to_offsets(spans.value_lengths().to_numpy())
    row_indices = parent_indices(offsets)
    start_word, end_word = (
        words.offsets[row_indices] + field.to_numpy()
        for field in spans.flatten().flatten()
    )
    byte_starts = np.append(words.starts, len(words.data))
    return (
        offsets,
        byte_starts[start_word],
        np.minimum(byte_starts[end_word], words.text_offsets[row_indices + 1]),
    )


def _extract_span_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in (batch[row_slice] for row_slice in text_slices(batch["text"])):
            words = Words(chunk["text"])
            offsets, starts, ends = _byte_spans(words, chunk["spans"])
            keys = [
                chunk[name].take(parent_indices(offsets))
                for name in ("doc_id", "text_key")
            ]
            texts = pa.array(
                [
                    words.data[start:end]
                    for start, end in zip(starts, ends, strict=True)
                ],
                pa.binary(),
            )
            columns = [*keys, *chunk["spans"].flatten().flatten(), texts]
            yield pa.record_batch(
                columns, ["doc_id", "text_key", "start", "end", "text"]
            )


def _remove_spans_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
    results = []
    for row_slice in text_slices(texts):
        words = Words(texts[row_slice])
        offsets, span_starts, span_ends = _byte_spans(words, spans[row_slice])
        keep_starts = np.insert(span_ends, offsets[:-1], words.text_offsets[:-1])
        keep_ends = np.insert(span_starts, offsets[1:], words.text_offsets[1:])
        segments = [
            words.data[start:end]
            for start, end in zip(keep_starts, keep_ends, strict=True)
        ]
        cleaned_texts = [
            b"".join(segments[offsets[i] + i : offsets[i + 1] + i + 1])
            for i in range(len(offsets) - 1)
        ]
        start_word, end_word = (
            field.to_numpy().astype(np.int64)
            for field in spans[row_slice].flatten().flatten()
        )
        fields = [
            words.counts,
            list_sums(end_word - start_word, offsets),
            pa.array(cleaned_texts, pa.binary()),
        ]
        results.append(
            pa.StructArray.from_arrays(fields, ["n_words", "n_removed", "kept"])
        )
    return pa.concat_arrays(results)
