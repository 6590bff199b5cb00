"""Detect and remove documents that overlap a benchmark, using suffix arrays over the training text.

Each task splits its documents into shards, builds a suffix array over each shard's words, and
binary-searches it for every suffix of every benchmark item. The corpus is never shuffled.
"""

from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.arrays import (
    list_array,
    merge_spans,
    parent_indices,
    concat_ranges,
    sort_with_indices,
)
from shelfcast.llm.suffix_array import NO_SYMBOL, SuffixArray
from shelfcast.llm.words import Words, text_slices
from shelfcast.operators.lookup import temp_column_name
from shelfcast.sources.scratch import materialize

# All non-alphanumeric ASCII characters.
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())


@dataclass(frozen=True)
class OverlapSettings:
    """Settings for benchmark overlap detection.

    A match requires ``window`` consecutive words of an item, or the whole item if it is shorter. Each suffix array
    covers about ``shard_bytes`` of text. Tasks hold about ``benchmark_bytes`` of items; a larger benchmark requires
    multiple passes over the corpus.
    """

    window: int = 10
    shard_bytes: int = 3 << 20
    benchmark_bytes: int = 16 << 20


def find_benchmark_overlap(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: OverlapSettings = OverlapSettings(),
) -> DataFrame:
    """Annotate each document with the spans of its ``text`` that match a benchmark of ``item_id`` and ``text``.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lower-cased. Adds these columns:

    - ``matches``: the matched spans, each with ``start`` and ``end`` word offsets (0-based, end exclusive), the length
      of the ``longest`` verbatim match within it, and the ``item_id``
    - ``n_words``; ``n_hit``, the number of words covered by any match; ``longest_match``; ``contaminated``
    - ``item_ids``: the sorted, distinct ids of the matched items

    Null texts have no words. Each row is checked independently, regardless of its id. Items with a null id still
    match but are omitted from ``item_ids``, and items are deduplicated. An empty benchmark matches nothing, and an
    empty corpus returns no rows. Other columns are preserved.
    """
    result_col = temp_column_name()
    items = (
        benchmark.select("item_id", "text").filter(F.col("text").isNotNull()).distinct()
    )
    total_bytes = items.agg(
        F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))
    ).first()[0]
    n_passes = ceil((total_bytes or 1) / settings.benchmark_bytes)

    def search(pass_idx: int) -> Column:
        return _find_benchmark_matches(
            items.filter(F.pmod(F.xxhash64("item_id", "text"), n_passes) == pass_idx),
            settings,
        )

    annotated = documents.withColumn(result_col, search(0))
    for pass_idx in range(1, n_passes):
        combined_matches = F.concat(
            F.col(result_col)["matches"], search(pass_idx)["matches"]
        )
        annotated = materialize(annotated).withColumn(
            result_col, F.col(result_col).withField("matches", combined_matches)
        )

    matches = F.sort_array(F.col(result_col)["matches"])
    overlap_columns = {
        "matches": matches,
        "n_words": F.col(result_col)["n_words"],
        "n_hit": _count_covered_words(matches),
        "longest_match": F.coalesce(F.array_max(matches["longest"]), F.lit(0)),
        "contaminated": F.size(matches) > 0,
        "item_ids": F.sort_array(F.array_distinct(F.array_compact(matches["item_id"]))),
    }
    return annotated.withColumns(overlap_columns).drop(result_col)


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: OverlapSettings = OverlapSettings(),
) -> DataFrame:
    """Drop documents that match any benchmark item and return the rest unchanged."""
    annotated = find_benchmark_overlap(
        documents.select("text", F.struct("*").alias("document")), benchmark, settings
    )
    return annotated.filter(~F.col("contaminated")).select("document.*")


class _BenchmarkItems:
    """Benchmark items encoded as a single word sequence, with a separator after each item."""

    def __init__(self, items: pa.Table, window: int):
        words = Words(items["text"], _SEPARATORS)
        codes, self.vocabulary = words.encode(lower=True)
        self.ids = items["item_id"].combine_chunks()
        self.codes = np.insert(codes, words.offsets[1:], len(self.vocabulary))
        self.item_at = parent_indices(words.offsets + np.arange(len(words.offsets)))
        self.window_at = np.minimum(words.counts, window)[self.item_at]

    def spelled_in(self, vocabulary: pa.BinaryArray) -> np.ndarray:
        """Re-encode the sequence with a shard's vocabulary. Separators and unknown words become ``NO_SYMBOL``."""
        shard_codes = (
            pc.index_in(self.vocabulary, vocabulary).fill_null(NO_SYMBOL).to_numpy()
        )
        return np.append(shard_codes, NO_SYMBOL)[self.codes]


def _find_benchmark_matches(items: DataFrame, settings: OverlapSettings) -> Column:
    encoded_items = _BenchmarkItems(items.toArrow(), settings.window)
    id_type = items.schema["item_id"].dataType.simpleString()

    @F.arrow_udf(
        f"n_words long, matches array<struct<start: long, end: long, longest: long, item_id: {id_type}>>"
    )
    def search_shards(texts: pa.Array) -> pa.Array:
        shards = text_slices(texts, settings.shard_bytes)
        return pa.concat_arrays(
            [_search_shard(texts[shard], encoded_items) for shard in shards]
        )

    return search_shards("text")


def _search_shard(texts: pa.Array, items: _BenchmarkItems) -> pa.StructArray:
    words = Words(texts, _SEPARATORS)
    codes, vocabulary = words.encode(lower=True)
    # End each document with a unique sentinel so matches cannot cross document boundaries.
    index = SuffixArray(
        np.insert(codes, words.offsets[1:], len(vocabulary) + np.arange(len(texts)))
    )
    text_starts = words.offsets + np.arange(len(texts) + 1)
    item_idx, start, length = _longest_matches(
        index, items, items.spelled_in(vocabulary)
    )

    item_offset = item_idx * len(index.symbols)
    span_offsets, end = merge_spans(start + item_offset, start + length + item_offset)
    first = span_offsets[:-1]
    item_idx = item_idx[first]
    start = start[first]
    end = end - item_offset[first]
    longest = np.maximum.reduceat(length, first)
    text_idx = np.searchsorted(text_starts, start, "right") - 1
    fields = [
        start - text_starts[text_idx],
        end - text_starts[text_idx],
        longest,
        items.ids.take(item_idx),
    ]
    text_idx, order = sort_with_indices(text_idx)
    matches = pa.StructArray.from_arrays(
        fields, ["start", "end", "longest", "item_id"]
    ).take(order)
    matches_per_text = list_array(
        matches, np.searchsorted(text_idx, np.arange(len(texts) + 1))
    )
    return pa.StructArray.from_arrays(
        [words.counts, matches_per_text], ["n_words", "matches"]
    )


def _longest_matches(
    index: SuffixArray, items: _BenchmarkItems, pattern: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the item index, shard position and longest length of each window match, sorted by item and position."""
    size = len(index.symbols)
    match_keys = np.empty(0, np.int64)
    lengths = np.empty(0, np.int64)
    for length, (suffixes, low, high) in enumerate(index.matches(pattern), 1):
        window_hits = np.flatnonzero(items.window_at[suffixes] <= length)
        # Deduplicate ranges: an item with repeated text matches the same range from several suffixes.
        window_hits = window_hits[
            np.unique(
                items.item_at[suffixes[window_hits]] * size + low[window_hits],
                return_index=True,
            )[1]
        ]
        suffixes = suffixes[window_hits]
        counts = (high - low)[window_hits]
        hit_keys = (
            np.repeat(items.item_at[suffixes], counts) * size
            + index.order[concat_ranges(low[window_hits], counts)]
        )
        if len(
            new_keys := np.sort(
                hit_keys[np.repeat(items.window_at[suffixes] == length, counts)]
            )
        ):
            insert_idx = np.searchsorted(match_keys, new_keys)
            match_keys = np.insert(match_keys, insert_idx, new_keys)
            lengths = np.insert(lengths, insert_idx, length)
        lengths[np.searchsorted(match_keys, hit_keys)] = length
    return match_keys // size, match_keys % size, lengths


def _count_covered_words(matches: Column) -> Column:
    """Count the words covered by at least one span. Spans must be sorted by start."""

    def add_span(acc: Column, match: Column) -> Column:
        max_end = F.greatest(acc["reach"], match["end"])
        n_covered = acc["words"] + max_end - F.greatest(acc["reach"], match["start"])
        return F.struct(n_covered.alias("words"), max_end.alias("reach"))

    zero = F.lit(0).cast("long")
    return F.aggregate(
        matches, F.struct(zero.alias("words"), zero.alias("reach")), add_span
    )["words"]
