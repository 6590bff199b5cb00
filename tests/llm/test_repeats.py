"""Test repeated-passage removal against a brute-force index of all word n-grams."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from numpy.lib.stride_tricks import sliding_window_view

from shelfcast.llm.repeats import RepeatSettings, _fingerprints, remove_repeats
from shelfcast.llm.words import Words
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    replace_random_words,
    random_text,
    with_clashing_columns,
    split_words,
)
from tests.support import rows

PASSAGE = random_text("passage", 40).split()
TEXTS = [
    *EDGE_CASE_TEXTS * 2,
    *(
        f"{random_text(seed, seed % 7)}\n{' '.join(PASSAGE[seed % 5 :])} {random_text(-seed, seed % 3)}"
        for seed in range(300)
    ),
    *(" ".join(PASSAGE[3 : 3 + length]) for length in (12, 13, 14)),
    " ".join(PASSAGE).upper(),
    *(replace_random_words(random_text("base", 200), seed, 6) for seed in range(12)),
    *(
        random_text(seed, 400, "ab").replace("a", "a ").replace("b", "b ")
        for seed in range(6)
    ),
    f"{random_text('twice', 20)} " * 2,
    *["la " * 500] * 2,
    *(
        f"{random_text(seed, 20_000)} {random_text('tail', 30)}"
        for seed in ("long", "longer")
    ),
]
DOCUMENT_ROWS = [
    ((index * 7919) % 1009 - 500, text) for index, text in enumerate(TEXTS)
]
DOCUMENT_ROWS += [
    (None, " ".join(PASSAGE)),
    (None, random_text("n", 20)),
    (900, random_text("n", 20)),
    (900, random_text("n", 25)),
]
DOCUMENT_ROWS += DOCUMENT_ROWS[20:22]


def brute_force_span_dedup(values, ngram_size=13):
    def enumerate_ngrams(words):
        return enumerate(
            tuple(words[start : start + ngram_size])
            for start in range(len(words) - ngram_size + 1)
        )

    min_id_by_ngram, results = {}, Counter()
    for doc_id, text in sorted(
        (row for row in values if row[0] is not None), key=lambda row: row[0]
    ):
        for _, ngram in enumerate_ngrams(split_words(text)):
            min_id_by_ngram.setdefault(ngram, doc_id)
    for doc_id, words in ((doc_id, split_words(text)) for doc_id, text in values):
        duplicate_starts = [
            start
            for start, ngram in enumerate_ngrams(words)
            if doc_id is not None and min_id_by_ngram[ngram] < doc_id
        ]
        removed = {
            position
            for start in duplicate_starts
            for position in range(start, start + ngram_size)
        }
        results[
            doc_id,
            len(words),
            len(removed),
            tuple(w for position, w in enumerate(words) if position not in removed),
        ] += 1
    return results


def summarise_cleaned(cleaned_df):
    results = rows(cleaned_df, "doc_id", "n_words", "n_removed", "kept_text")
    return Counter(
        (*id_and_counts, tuple(split_words(kept_text)))
        for *id_and_counts, kept_text in results
    )


def test_removed_words_match_brute_force(spark):
    assert summarise_cleaned(
        remove_repeats(make_documents(spark, DOCUMENT_ROWS))
    ) == brute_force_span_dedup(DOCUMENT_ROWS)


@pytest.mark.parametrize(
    "max_prefixes", [100_000, 5], ids=["crowds scattered", "plan cut short"]
)
def test_matches_brute_force_with_small_groups_and_long_prefixes(
    spark, as_if_large, max_prefixes
):
    small_limits = RepeatSettings(
        sieve_suffixes=5000, group_suffixes=800, max_prefixes=max_prefixes, fan_out=4
    )
    assert summarise_cleaned(
        remove_repeats(make_documents(spark, DOCUMENT_ROWS), small_limits)
    ) == brute_force_span_dedup(DOCUMENT_ROWS)


def test_preserves_remaining_whitespace_and_input_columns(spark):
    df = with_clashing_columns(
        make_documents(
            spark, [(1, "a b c d"), (2, " é\ta b\n\nc d  y\nb c d\n"), (3, None)]
        )
    )
    cleaned_df = remove_repeats(df, RepeatSettings(min_words=3))
    assert rows(cleaned_df, *df.columns) == rows(df)
    assert [
        (row.kept_text, [*map(tuple, row.removed)])
        for row in cleaned_df.orderBy("doc_id").collect()
    ] == [
        ("a b c d", []),
        (" é\ty\n", [(1, 5), (6, 9)]),
        ("", []),
    ]


def test_id_and_short_hash_collision_does_not_modify_unique_text(spark, hash_twins):
    duplicate_text, unique_text = hash_twins
    df = make_documents(
        spark,
        [
            (1, duplicate_text),
            (2, duplicate_text),
            (2, unique_text),
            (3, duplicate_text),
        ],
    )
    actual = rows(
        remove_repeats(df.withColumn("doc_id", df["doc_id"].cast("int"))),
        "doc_id",
        "text",
        "kept_text",
    )
    assert set(actual) == {
        (1, duplicate_text, duplicate_text),
        (2, duplicate_text, ""),
        (2, unique_text, unique_text),
        (3, duplicate_text, ""),
    }


def test_finds_duplicates_despite_partial_fingerprint_collision(spark):
    words = [f"w{index}" for index in range(400_000)]
    high_bits = (
        _fingerprints(
            sliding_window_view(Words(pa.array([" ".join(words)])).hashes(), 13)
        )
        >> 32
    )
    values, counts = np.unique(high_bits, return_counts=True)
    duplicate_text, colliding_text = (
        " ".join(words[start : start + 13])
        for start in np.flatnonzero(high_bits == values[counts == 2][0])
    )
    cleaned_df = remove_repeats(
        make_documents(
            spark, [(1, duplicate_text), (2, colliding_text), (3, duplicate_text)]
        ).coalesce(1)
    )
    assert rows(cleaned_df, "doc_id", "kept_text") == [
        (1, duplicate_text),
        (2, colliding_text),
        (3, ""),
    ]
