"""Test near-duplicate clusters against a brute-force all-pairs comparison."""

from collections import Counter
from dataclasses import replace
from itertools import combinations, pairwise

import numpy as np
import pytest

from shelfcast.llm import chosen_path
from shelfcast.llm.chosen_path import SimilaritySettings, candidate_groups
from shelfcast.llm.components import connected_components
from shelfcast.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from shelfcast.llm.queries import near_duplicate_classes
from shelfcast.sources.scratch import materialize
from shelfcast.sources.tables import read_table, create_small_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    make_documents,
    replace_random_words,
    random_text,
    with_clashing_columns,
    split_words,
)
from tests.support import rows

SETTINGS = SimilaritySettings(shingle_words=4)


def brute_force_clusters(values, shingle_size=4):
    tokenized_docs = [split_words(ascii_lower(text)) for _, text in values]
    shingle_sets = [
        {
            tuple(words[start : start + shingle_size])
            for start in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        for words in tokenized_docs
    ]
    clusters = [{index} for index in range(len(values))]
    for (i, first), (j, second) in combinations(enumerate(shingle_sets), 2):
        if (
            j not in clusters[i]
            and first
            and 100 * len(first & second) >= 80 * len(first | second)
        ):
            for index in (merged := clusters[i] | clusters[j]):
                clusters[index] = merged
    min_ids = [
        min({values[index][0] for index in members} - {None}, default=None)
        for members in clusters
    ]
    return Counter(
        (doc_id, len(shingle_sets[index]), min_ids[index], doc_id == min_ids[index])
        for index, (doc_id, _) in enumerate(values)
    )


def make_adversarial_corpus():
    base = random_text("base", 80)
    passage = random_text("passage", 70)
    chain_words = random_text("chain", 600).split()
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *("a b", "A  B\n", "a b c", "a b c d", "é", "É"),
        *[random_text("copies", 50)] * 60,
        *(replace_random_words(base, seed, 1 + seed % 4) for seed in range(150)),
        *(f"{random_text(seed, seed % 60)} {passage}" for seed in range(150)),
        *(" ".join(chain_words[start : start + 103]) for start in range(0, 500, 10)),
        *(
            " ".join(random_text(f"edge{seed}", 103).split()[:length])
            for seed in range(20)
            for length in (103, 83 - seed % 2)
        ),
        *(random_text(f"alone{seed}", 40) for seed in range(100)),
        *(
            replace_random_words(random_text("long", 30_000), seed, 100)
            for seed in range(2)
        ),
    ]
    return [((index * 7919) % 1009, text) for index, text in enumerate(texts)]


def test_clusters_match_brute_force(spark):
    values = make_adversarial_corpus()
    assert Counter(
        rows(find_near_duplicates(make_documents(spark, values), SETTINGS))
    ) == brute_force_clusters(values)


def test_clusters_match_brute_force_with_small_leaf_and_block_limits(
    spark, as_if_large
):
    values = make_adversarial_corpus()
    small_limits = replace(SETTINGS, leaf_sets=6, block_bytes=60_000)
    assert Counter(
        rows(find_near_duplicates(make_documents(spark, values), small_limits))
    ) == brute_force_clusters(values)


def test_hot_node_skew_handling_does_not_change_candidates(spark, monkeypatch):
    rng = np.random.default_rng(1)
    signatures = rng.integers(1 << 16, size=(900, SETTINGS.tokens), dtype=np.uint16)
    signatures[:300] *= rng.random((300, SETTINGS.tokens)) < 0.1
    signatures[300:320] = signatures[320:340]
    signatures_df = materialize(
        create_small_table(
            spark, enumerate(map(bytes, signatures)), "vertex bigint, signature binary"
        )
    )
    single_round_settings = replace(SETTINGS, rounds=1, leaf_sets=50)
    monkeypatch.setattr(chosen_path, "_SETS_PER_DRAW", 1)
    results = []
    for max_hot_nodes in (0, 5, 10_000):
        monkeypatch.setattr(chosen_path, "_MAX_HOT_NODES", max_hot_nodes)
        results.append(rows(candidate_groups(signatures_df, single_round_settings)))
    assert results[0] == results[1] == results[2]
    assert {vertex for _, vertex in results[0]} == set(range(340))


def test_deduplicates_by_text_with_null_and_duplicate_ids(spark):
    text_a, text_b, text_c, text_d = (random_text(seed, 200) for seed in range(4))
    values = [
        (5, text_a),
        (5, text_a),
        (5, replace_random_words(text_a, 1, 1)),
        (None, text_a),
        (5, text_b),
        (3, text_b),
        (None, text_c),
        (None, text_c),
    ]
    values += [(9, text_d), (7, None), (7, None)]
    df = with_clashing_columns(make_documents(spark, values))
    assert Counter(rows(find_near_duplicates(df, SETTINGS))) == brute_force_clusters(
        values
    )
    deduped_df = drop_near_duplicates(df)
    assert deduped_df.columns == df.columns and set(rows(deduped_df)) <= set(rows(df))
    assert rows(deduped_df, "doc_id") == [(None,), (3,), (5,), (7,), (7,), (9,)]


def test_id_and_short_hash_collision_does_not_drop_unique_text(spark, hash_twins):
    duplicate_text, unique_text = hash_twins
    deduped_df = drop_near_duplicates(
        make_documents(
            spark, [(1, duplicate_text), (None, duplicate_text), (None, unique_text)]
        )
    )
    assert set(rows(deduped_df, "doc_id", "text")) == {
        (1, duplicate_text),
        (None, unique_text),
    }


def test_query_matches_brute_force(spark, sample_dir):
    values = rows(read_table(spark, sample_dir, "documents"), "doc_id", "text")
    assert Counter(
        rows(near_duplicate_classes(spark, sample_dir))
    ) == brute_force_clusters(values)


def test_higher_recall_requires_more_trees():
    assert (
        1
        < replace(SETTINGS, recall=0.9).trees
        < SETTINGS.trees
        < replace(SETTINGS, recall=0.9999).trees
    )
    with pytest.raises(ValueError, match="recall"):
        replace(SETTINGS, recall=1.0)


def test_connected_components_handles_long_paths_and_hubs(spark):
    path = [(index * 37) % 101 for index in range(101)]
    edges = [
        *pairwise(path),
        *((900, spoke) for spoke in range(500, 800)),
        (7000, 7000),
        (900, 500),
    ]
    components_df = connected_components(
        create_small_table(spark, edges, "a bigint, b bigint")
    )
    assert rows(components_df) == [(vertex, 0) for vertex in range(101)] + [
        (vertex, 500) for vertex in (*range(500, 800), 900)
    ]
