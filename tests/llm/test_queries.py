"""Test that the built-in corpus queries match their reference SQL and handle empty tables."""

import pytest

from shelfcast.llm import queries
from tests.support import assert_same_rows, run_sql


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.url_verdicts, queries.URL_RULES_SQL),
        (queries.benchmark_overlap, queries.BENCHMARK_OVERLAP_SQL),
        (queries.near_duplicate_classes, queries.NEAR_DUPLICATE_CLASSES_SQL),
        (queries.repeated_passages, queries.REPEATED_PASSAGES_SQL),
        (queries.formatted_chats, queries.CHAT_DIGESTS_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql(spark, sample_dir, query, statement):
    expected = run_sql(statement, sample_dir)
    assert len(expected)
    assert_same_rows(query(spark, sample_dir).select(*expected.column_names), expected)


@pytest.mark.parametrize(
    "query",
    [
        queries.document_languages,
        queries.source_schedule,
        queries.url_verdicts,
        queries.stored_token_checksums,
        queries.benchmark_overlap,
        queries.personal_data_spans,
        queries.near_duplicate_classes,
        queries.embedding_neighbours,
        queries.repeated_passages,
        queries.formatted_chats,
    ],
)
def test_query_returns_no_rows_for_empty_tables(spark, empty_corpus_dir, query):
    assert query(spark, empty_corpus_dir).collect() == []
