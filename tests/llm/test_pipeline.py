"""Test that each corpus pipeline stage removes exactly the rows injected for that stage."""

from pathlib import Path

import pytest

import corpus_pipeline
from shelfcast.llm.mixing import schedule_sources
from shelfcast.llm.token_store import read_token_store
from shelfcast.sources.scratch import materialize
from shelfcast.sources.tables import read_table, create_small_table
from tests.llm.corpus import replace_random_words, random_text, with_clashing_columns
from tests.support import rows

ALPHABETS = {"aa": "abcdefgh", "bb": "mnopqrst"}
BENCHMARK_ITEM = random_text("item", 20, ALPHABETS["aa"])
CLEAN_DOCUMENTS = [
    (
        doc_id,
        random_text(doc_id, 150, ALPHABETS[lang]),
        lang,
        "hot" if doc_id < 120 else ("small", None)[doc_id % 2],
    )
    for doc_id, lang in enumerate([*ALPHABETS] * 80)
]
CLEAN_DOCUMENTS += [(160, random_text("long", 50_000, ALPHABETS["bb"]), None, "small")]
BAD_DOCUMENTS_BY_STAGE = {
    "language_id": [
        (200, None, None, None),
        (201, "", "aa", "hot"),
        (202, "12 34", "aa", "hot"),
    ],
    "near_duplicates": [
        (210, CLEAN_DOCUMENTS[0][1], None, "hot"),
        (211, replace_random_words(CLEAN_DOCUMENTS[1][1], 1, 2), "bb", "small"),
        CLEAN_DOCUMENTS[2],
    ],
    "decontamination": [
        (
            None,
            f"{random_text('host', 100, ALPHABETS['aa'])} {BENCHMARK_ITEM}",
            "aa",
            "small",
        )
    ],
}


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    values = CLEAN_DOCUMENTS + [
        row for bad_rows in BAD_DOCUMENTS_BY_STAGE.values() for row in bad_rows
    ]
    df = with_clashing_columns(
        create_small_table(
            spark, values, "doc_id bigint, text string, lang string, source string"
        )
    )
    df.write.parquet(f"{data_dir}/documents.parquet")
    create_small_table(
        spark, [(1, BENCHMARK_ITEM)], "item_id bigint, text string"
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_pipeline_drops_expected_rows_per_stage_and_stores_remaining_rows(
    spark, corpus_dir
):
    docs_df = read_table(spark, corpus_dir, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = materialize(stage(spark, docs_df, corpus_dir))
        assert (
            filtered_df.dtypes == docs_df.dtypes
            and filtered_df.exceptAll(docs_df).isEmpty()
        )
        dropped = rows(
            docs_df.exceptAll(filtered_df), "doc_id", "text", "lang", "source"
        )
        if name in BAD_DOCUMENTS_BY_STAGE:
            assert set(dropped) == set(BAD_DOCUMENTS_BY_STAGE[name])
        else:
            assert {row[3] for row in dropped} == {"hot"}
            slot_by_id = dict(rows(schedule_sources(docs_df), "doc_id", "slot"))
        docs_df = filtered_df

    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.glob("shelfcast/*"))
    stored = rows(corpus_pipeline.run(spark, corpus_dir), "doc_id", "start", "n_tokens")
    assert [row[:1] for row in stored] == rows(docs_df, "doc_id")
    stored.sort(key=lambda row: slot_by_id[row[0]])
    assert [start for _, start, _ in stored] == [0] + [
        start + length for _, start, length in stored[:-1]
    ]
    assert sorted(
        path.name.split("-")[0]
        for path in set(checkpoint_dir.glob("shelfcast/*")) - existing_paths
    ) == ["scratch", "tokens"]


def test_empty_corpus_writes_empty_token_store_to_output_path(
    spark, empty_corpus_dir, tmp_path
):
    corpus_pipeline.main([empty_corpus_dir, str(tmp_path)])
    assert read_token_store(spark, str(tmp_path)).collect() == []
