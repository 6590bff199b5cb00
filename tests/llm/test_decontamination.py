"""Test benchmark overlap detection against a brute-force reference."""

import re

import pytest

from shelfcast.llm.decontamination import (
    OverlapSettings,
    drop_contaminated,
    find_benchmark_overlap,
)
from shelfcast.sources.tables import create_small_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    make_documents,
    physical_plan,
    random_text,
    with_clashing_columns,
)
from tests.support import rows

LONG_ITEM = random_text("item", 30).split()
ITEMS = [
    (2, " ".join(LONG_ITEM)),
    (2, " ".join(LONG_ITEM)),
    (10, " ".join(LONG_ITEM[15:] + random_text("other", 9).split())),
    (3, "Short, É item!"),
    (4, "la " * 25),
    (5, " ?! "),
    (6, None),
    (None, "nameless item"),
    *(
        (100 + seed, random_text(seed, 14, "ab").replace("a", "a "))
        for seed in range(5)
    ),
]
TEXTS = [
    *EDGE_CASE_TEXTS,
    "before " + ", ".join(LONG_ITEM).upper() + " after",
    " ".join(LONG_ITEM[:9]),
    " ".join(LONG_ITEM[9:18]),
    " ".join(LONG_ITEM[:10] + ["gap"] + LONG_ITEM[3:14]),
    "a short É_item; a short é item; short É",
    "la " * 3000,
    "the nameless item",
    random_text("long", 60_000) + " " + " ".join(LONG_ITEM[-10:]),
    *(random_text(seed, 200, "ab").replace("a", "a ") for seed in range(3, 12)),
]


def normalised_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def brute_force_contamination(text):
    doc_words = normalised_words(text)
    hit_positions = set()
    matched_ids = set()
    longest_match = 0
    for item_id, item_words in (
        (item_id, normalised_words(item_text))
        for item_id, item_text in ITEMS
        if normalised_words(item_text)
    ):
        ngram_size = min(len(item_words), 10)
        for doc_start in (
            position for position, word in enumerate(doc_words) if word in item_words
        ):
            for item_start in range(len(item_words) - ngram_size + 1):
                if (
                    doc_words[doc_start : doc_start + ngram_size]
                    == item_words[item_start : item_start + ngram_size]
                ):
                    hit_positions.update(range(doc_start, doc_start + ngram_size))
                    matched_ids.add(item_id)
                    lengths = range(ngram_size, len(item_words) - item_start + 1)
                    longest_match = max(
                        longest_match,
                        *(
                            n
                            for n in lengths
                            if doc_words[doc_start : doc_start + n]
                            == item_words[item_start : item_start + n]
                        ),
                    )
    return (
        len(doc_words),
        len(hit_positions),
        sorted(matched_ids - {None}),
        longest_match,
        bool(hit_positions),
    )


def make_benchmark(spark, items=ITEMS):
    return create_small_table(spark, items, "item_id bigint, text string")


@pytest.mark.parametrize(
    "settings",
    [OverlapSettings(), OverlapSettings(shard_bytes=500, benchmark_bytes=400)],
    ids=["whole", "in pieces"],
)
def test_overlap_matches_brute_force(spark, settings):
    documents_df = make_documents(
        spark, [*enumerate(TEXTS), (8, TEXTS[8]), (None, TEXTS[11])]
    )
    actual = find_benchmark_overlap(
        documents_df, make_benchmark(spark), settings
    ).collect()
    assert len(actual) == len(TEXTS) + 2
    for row in actual:
        assert (
            row.n_words,
            row.n_hit,
            row.item_ids,
            row.longest_match,
            row.contaminated,
        ) == brute_force_contamination(row.text)


def test_matches_include_span_of_each_benchmark_item(spark):
    benchmark_df = make_benchmark(spark).selectExpr(
        "concat('q', item_id) AS item_id", "text"
    )
    (row,) = find_benchmark_overlap(
        make_documents(spark, [(1, TEXTS[8])]), benchmark_df
    ).collect()
    assert [tuple(match) for match in row.matches] == [
        (1, 31, 30, "q2"),
        (16, 31, 15, "q10"),
    ]


def test_drop_contaminated_preserves_clean_rows_without_shuffle(spark):
    documents_df = with_clashing_columns(
        create_small_table(
            spark, [(text, 1) for text in TEXTS], "text string, contaminated int"
        )
    )
    clean_df = drop_contaminated(documents_df, make_benchmark(spark))
    assert clean_df.columns == documents_df.columns
    assert rows(clean_df) == [
        row for row in rows(documents_df) if not brute_force_contamination(row[0])[-1]
    ]
    assert "Exchange" not in physical_plan(clean_df)


def test_empty_benchmark_drops_no_documents(spark):
    assert drop_contaminated(
        make_documents(spark, enumerate(TEXTS)), make_benchmark(spark, [])
    ).count() == len(TEXTS)
