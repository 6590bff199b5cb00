"""Test the executor-side kernels against plain Python reference implementations on arbitrary input."""

from collections import defaultdict
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm.arrays import (
    mix64,
    lengths_to_offsets,
    sort_with_indices,
    iter_complete_groups,
)
from shelfcast.llm.grammar import compress
from shelfcast.llm.hamming import MultiIndex, hamming_distances
from shelfcast.llm.packets import PacketRouter
from shelfcast.llm.shingles import shingle_sets, similar_pairs, sketch
from shelfcast.llm.suffix_array import NO_SYMBOL, SuffixArray
from shelfcast.llm.suffix_trees import PrefixPlan, deep_nodes, extend_prefixes
from shelfcast.llm.words import Words, text_slices
from tests.llm.corpus import ascii_lower, split_words
from tests.support import rows

no_deadline = settings(deadline=None, database=None)
texts = st.lists(st.none() | st.text("aAb é\n\t\x00😀", max_size=30), max_size=8)
symbols = st.lists(st.integers(0, 3), max_size=60)


@no_deadline
@given(texts)
def test_word_tokenization_matches_regex(values):
    words = Words(pa.array(["left out", *values], pa.string())[1:])
    codes, vocabulary = words.encode(lower=True)
    actual = [
        [word.decode() for word in vocabulary.take(codes[a:b]).to_pylist()]
        for a, b in pairwise(words.offsets)
    ]
    assert actual == [split_words(ascii_lower(value)) for value in values]


@no_deadline
@given(texts, st.integers(1, 40))
def test_text_slices_cover_each_text_exactly_once(values, size):
    assert [
        value
        for chunk in text_slices(pa.array(values, pa.string()), size)
        for value in values[chunk]
    ] == values


@no_deadline
@given(st.lists(st.integers(0, 5) | st.integers(0, 2**63 - 1)))
def test_sort_is_stable_for_small_and_large_keys(keys):
    sorted_keys, indices = sort_with_indices(np.array(keys, np.int64))
    assert list(zip(sorted_keys, indices, strict=True)) == sorted(
        (key, index) for index, key in enumerate(keys)
    )


@no_deadline
@given(symbols, st.integers(1, 9))
def test_groups_are_not_split_across_batches(keys, batch_rows):
    batches = pa.table({"key": pa.array(sorted(keys), pa.int64())}).to_batches(
        batch_rows
    )
    rebatched = iter_complete_groups(batches, ["key"])
    actual = [
        batch["key"][start:stop].to_pylist()
        for batch, offsets in rebatched
        for start, stop in pairwise(offsets)
    ]
    assert actual == [list(group) for _, group in groupby(sorted(keys))]


@pytest.mark.parametrize("fan_out", [3, 100], ids=["three shuffles", "one shuffle"])
def test_router_delivers_records_to_targets_within_fan_out_limit(spark, fan_out):
    router = PacketRouter(20, fan_out)
    records = np.arange(1000)
    hashes = mix64((records % 200).view(np.uint64))
    packets = router.pack(hashes, records)
    assert len(packets) <= fan_out

    def decode_records(buffer):
        return pa.record_batch({"records": [np.sort(np.frombuffer(buffer, np.int64))]})

    groups_df = router.deliver(
        spark.createDataFrame(pa.table(packets)),
        decode_records,
        "records array<bigint>",
    )
    assert rows(groups_df) == sorted(
        (records[(hashes >> 32) * 20 >> 32 == target].tolist(),) for target in range(20)
    )


@no_deadline
@given(symbols, symbols)
def test_suffix_array_finds_all_occurrences_of_pattern_substrings(text, pattern):
    text = [*text, 4]
    index = SuffixArray(np.array(text))
    assert index.order.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )
    actual = {
        (suffix, length, position)
        for length, step in enumerate(index.matches(np.array([*pattern, NO_SYMBOL])), 1)
        for suffix, low, high in zip(*step, strict=True)
        for position in index.order[low:high]
    }
    assert actual == {
        (suffix, length, position)
        for suffix in range(len(pattern))
        for length in range(1, len(pattern) - suffix + 1)
        for position in range(len(text))
        if text[position : position + length] == pattern[suffix : suffix + length]
    }


@no_deadline
@given(st.lists(st.tuples(*[st.integers(0, 2)] * 4), max_size=60))
def test_deep_nodes_group_suffixes_with_identical_paths(paths):
    leaves, offsets = deep_nodes(np.array(paths, np.uint64).reshape(-1, 4))
    leaves_by_path = defaultdict(list)
    for leaf, path in enumerate(paths):
        leaves_by_path[path].append(leaf)
    assert sorted(sorted(leaves[a:b]) for a, b in pairwise(offsets)) == sorted(
        s for s in leaves_by_path.values() if len(s) > 1
    )


def test_prefix_is_extended_only_while_frequent():
    symbol = np.ones(1, np.uint64)
    short_prefix = extend_prefixes(np.zeros(1, np.uint64), symbol)
    plan = PrefixPlan(
        np.sort(np.concatenate([short_prefix, extend_prefixes(short_prefix, symbol)]))
    )
    prefixes, hot_indices = plan.prefixes(
        np.array([[2, 1], [2, 2], [1, 2], [1, 3], [1, 1]], np.uint64)
    )
    assert prefixes[0] == prefixes[1] and len(set(prefixes[1:])) == 4
    assert hot_indices.tolist() == [4]


@no_deadline
@given(
    st.lists(symbols.filter(bool), min_size=1, max_size=6),
    st.integers(0, 99),
    st.integers(0, 99),
)
def test_grammar_compression_round_trips_documents_and_ranges(
    tokenized_docs, start, length
):
    ids = np.concatenate(tokenized_docs)
    grammar, compressed, offsets = compress(
        ids, lengths_to_offsets([*map(len, tokenized_docs)]), min_count=2, min_gain=0
    )
    assert [
        grammar.expand(compressed[a:b]).tolist() for a, b in pairwise(offsets)
    ] == tokenized_docs
    assert (
        grammar.extract(compressed, start, start + length).tolist()
        == ids[start : start + length].tolist()
    )


def test_grammar_nests_rules_and_merges_most_frequent_pair_first():
    grammar, compressed, _ = compress(
        np.zeros(1024, int), np.array([0, 1024]), min_count=2, min_gain=0
    )
    assert len(compressed) == 2 and grammar.lengths.tolist() == [
        2**level for level in range(1, 10)
    ]
    grammar, _, _ = compress(
        np.array([0, 1, 2, 0, 1, 2, 1, 2]),
        np.array([0, 3, 6, 8]),
        min_count=2,
        min_gain=0,
    )
    assert grammar.rules.tolist() == [[1, 2], [0, 3]]


@no_deadline
@given(
    st.lists(st.sets(st.integers(0, 11), min_size=1), min_size=1, max_size=7),
    st.integers(1, 100),
)
def test_similar_pairs_applies_inclusive_jaccard_threshold(sets, threshold_pct):
    similar = similar_pairs(
        [np.array(sorted(shingles), np.uint64) for shingles in sets], threshold_pct
    )
    for i, first in enumerate(sets):
        for j, second in enumerate(sets[:i]):
            assert (
                similar[i, j]
                == similar[j, i]
                == (100 * len(first & second) >= threshold_pct * len(first | second))
            )


def test_signature_agreement_estimates_jaccard_similarity():
    paired_texts = [
        " ".join(f"p{pair}w{word}" for word in range(start, start + 90))
        for pair in range(300)
        for start in (0, 10)
    ]
    signatures = (
        sketch(shingle_sets(pa.array(paired_texts), 1), 128, seed=1)
        .field("signature")
        .to_pylist()
    )
    tokens = np.frombuffer(b"".join(signatures), np.uint16).reshape(-1, 2, 128)
    agreement = (tokens[:, 0] == tokens[:, 1]).mean(axis=1)
    assert agreement.mean() == pytest.approx(0.8, abs=0.01)
    assert agreement.std() == pytest.approx((0.8 * 0.2 / 128) ** 0.5, rel=0.2)


@pytest.mark.parametrize(
    "rows", [300, 5000], ids=["narrow substrings", "wide substrings"]
)
def test_probe_retrieves_all_codes_within_radius_with_few_false_positives(rows):
    codes = np.random.default_rng(0).integers(256, size=(rows, 8), dtype=np.uint8)
    index = MultiIndex(codes)
    retrieved = np.zeros((5, rows), bool)
    distances = np.stack([hamming_distances(codes, code) for code in codes[:5]])
    for radius in range(65):
        retrieved[index.probe(codes[:5], radius)] = True
        assert retrieved[distances <= radius].all()
        assert radius > 7 or retrieved.mean() < 0.1
