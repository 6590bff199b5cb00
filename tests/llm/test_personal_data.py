"""Test PII rules against reference regexes and the span model on unseen text. All test data is synthetic."""

import random
import re

import pytest
from pyspark.sql import functions as F

from shelfcast.llm.personal_data import find_personal_data, fit_span_model
from shelfcast.llm.queries import personal_data_spans
from shelfcast.llm.span_candidates import RULE_KINDS
from shelfcast.llm.span_examples import generate_examples
from shelfcast.sources.tables import read_table, create_small_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_native_plan,
    make_documents,
    physical_plan,
    random_text,
    sha256,
    with_clashing_columns,
)
from tests.support import rows


def extract_digits(value):
    return [int(character) for character in value if character.isdigit()]


def passes_luhn(value):
    return (
        sum(
            sum(divmod(digit * (1 + position % 2), 10))
            for position, digit in enumerate(extract_digits(value)[::-1])
        )
        % 10
        == 0
    )


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: all(int(octet) <= 255 for octet in value.split(".")),
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 16 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}
TEXT_FRAGMENTS = [
    *"a_ .-+@(😀\x01\n",
    "0",
    "7",
    "255",
    "256",
    "0000000000001",
    "10.2.3.4",
    "x@example.org",
]
TEXT_FRAGMENTS += ["4111 1111 1111 1111"]


def find_reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def model(spark):
    return fit_span_model(generate_examples(spark))


def test_rule_spans_match_reference_regexes(spark, model):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(14))) for _ in range(3000)
    ]
    texts += [
        *EDGE_CASE_TEXTS[:-1],
        "a@b.c_d@e.f",
        "+1 (202) 555-0101 4111111111111111",
        "1.2.3.4.5.6.7.8",
        "0" * 20,
    ]
    results = find_personal_data(
        make_documents(spark, enumerate(texts)), model
    ).collect()
    assert {span.kind for row in results for span in row.spans} >= set(RULES)
    for row in results:
        assert [
            span[:3] for span in row.spans if span.kind in RULES
        ] == find_reference_spans(row.text), row.text


def test_model_has_high_recall_and_precision_on_unseen_examples(spark, model):
    unseen_df = generate_examples(spark, 2000, seed=7).withColumnRenamed(
        "spans", "truth"
    )
    results = find_personal_data(unseen_df, model).collect()
    pairs = [
        (
            set(row.truth),
            {span[:3] for span in row.spans if span.kind not in RULE_KINDS},
        )
        for row in results
    ]
    true_positives = sum(len(expected & predicted) for expected, predicted in pairs)
    assert true_positives / sum(len(expected) for expected, _ in pairs) > 0.95
    assert true_positives / sum(len(predicted) for _, predicted in pairs) > 0.95


def test_context_disambiguates_similar_patterns(spark, model):
    expected = {
        "Please call me on 2025550143 today": "Please call me on <TELEPHONE> today",
        "Your order 2025550143 has shipped": "Your order 2025550143 has shipped",
        "set password=9f86d081884c7d659a here": "set password=<SECRET> here",
        "see commit 9f86d081884c for more": "see commit 9f86d081884c for more",
        "I am jane at example dot org.": "I am <MAILBOX>.",
        "We met on 2021-03-14 at 12:30:05": "We met on 2021-03-14 at 12:30:05",
        "\ufeff😀 10.0.0.1\ufeff+1 202 555 0143, 10.2.3.4@example.org": "\ufeff😀 <IP>\ufeff<PHONE>, <EMAIL>",
        random_text(1, 500): random_text(1, 500),
        None: "",
    }
    result_df = find_personal_data(make_documents(spark, enumerate(expected)), model)
    assert dict(rows(result_df, "text", "redacted")) == expected


def test_long_runs_and_many_spans_do_not_overflow_stack_or_hang(spark, model):
    runs = [
        "a" * 300_000 + " @",
        "1 " * 200_000,
        "1" * 300_000,
        "a." * 200_000 + " at x",
        "+1" + " " * 300_000,
    ]
    texts = [*runs, "a@b" + ".c" * 100_000, "é 10.0.0.1 " * 20_000]
    results = (
        find_personal_data(make_documents(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [sum(span.kind in RULES for span in row.spans) for row in results] == [
        0
    ] * len(runs) + [1, 20_000]
    assert results[-1].redacted == "é <IP> " * 20_000


def test_detection_preserves_rows_without_python_udfs_or_shuffle(
    spark, model, sample_dir
):
    null_ids_df = read_table(spark, sample_dir, "documents").withColumn(
        "doc_id", F.lit(None)
    )
    df = with_clashing_columns(null_ids_df, but=["spans"])
    result_df = find_personal_data(df, model)
    assert (
        result_df.columns == [*df.columns, "spans", "redacted"]
        and result_df.count() == df.count()
    )
    assert_native_plan(result_df)
    assert "Exchange" not in physical_plan(result_df)


def test_only_rules_apply_without_training_examples(spark):
    null_examples_df = create_small_table(
        spark,
        [(None, None)],
        "text string, spans array<struct<kind: string, start: int, end: int>>",
    )
    result_df = find_personal_data(
        make_documents(spark, [(1, "ssn 078-05-1120 at 10.0.0.1")]),
        fit_span_model(null_examples_df),
    )
    assert rows(result_df, "redacted") == [("ssn 078-05-1120 at <IP>",)]


def test_query_reports_rule_span_counts_and_digests(spark, sample_dir):
    text_by_id = dict(
        rows(read_table(spark, sample_dir, "documents"), "doc_id", "text")
    )
    results = rows(personal_data_spans(spark, sample_dir))
    assert len(results) == len(text_by_id) and any(row[-1] for row in results)
    for doc_id, *counts, digest, serialized_spans in results:
        expected = find_reference_spans(text_by_id[doc_id])
        serialized_expected = ",".join(":".join(map(str, span)) for span in expected)
        assert counts == [sum(span[0] == kind for span in expected) for kind in RULES]
        assert digest == sha256(serialized_expected) and serialized_spans.startswith(
            serialized_expected
        )
