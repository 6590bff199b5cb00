"""Test language identification using accuracy on held-out data."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.llm.language import (
    LanguageSettings,
    drop_unidentified,
    fit_language_model,
    identify_languages,
)
from shelfcast.llm.queries import document_languages
from shelfcast.sources.tables import read_table, create_small_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    physical_plan,
    random_text,
    with_clashing_columns,
)
from tests.support import rows

SETTINGS = LanguageSettings(steps=400)
# Synthetic languages with overlapping alphabets.
ALPHABETS = {"aa": "abcdefgh", "bb": "defghijk", "cc": "ghijkäöü"}


def make_labelled_texts(spark, seeds, n_words):
    values = [
        (lang, random_text(f"{lang}{seed}", n_words, alphabet))
        for lang, alphabet in ALPHABETS.items()
        for seed in seeds
    ]
    return create_small_table(spark, values, "lang string, text string")


@pytest.fixture(scope="module")
def training(spark):
    invalid_df = create_small_table(
        spark,
        [(None, "abc"), ("aa", None), ("zz", "123"), ("zz", "")],
        "lang string, text string",
    )
    return make_labelled_texts(spark, range(80), 60).union(invalid_df)


@pytest.fixture(scope="module")
def model(training):
    return fit_language_model(training, SETTINGS)


def test_identifies_unseen_texts_case_insensitively(spark, model):
    unseen_df = make_labelled_texts(spark, range(100, 140), 25)
    predictions_df = identify_languages(
        unseen_df.union(unseen_df.withColumn("text", F.upper("text"))), model
    )
    assert model.languages == tuple(ALPHABETS)
    assert (
        predictions_df.filter("lang <> lang_pred OR rejected OR score < 0.9").count()
        == 0
    )


def test_single_word_scores_are_calibrated(spark, model):
    predictions_df = identify_languages(
        make_labelled_texts(spark, range(100, 500), 1), model
    )
    accuracy, mean_score = predictions_df.agg(
        F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.avg("score")
    ).first()
    assert 0.6 < accuracy < 0.99
    assert mean_score == pytest.approx(accuracy, abs=0.08)


def test_rejection_is_calibrated_on_full_text(spark):
    def make_text(lang, seed):
        # Synthetic layout: known words align with the sampled excerpts, and random characters fill the rest.
        code_points = np.random.default_rng([seed, ord(lang[0])]).integers(
            0x4E00, 0x9FA5, (60, 5)
        )
        filler = " ".join("".join(map(chr, word)) for word in code_points)
        return f"{random_text(lang, 8, ALPHABETS[lang])} {filler} " * 8

    values = [(lang, make_text(lang, seed)) for lang in ALPHABETS for seed in range(20)]
    corpus_df = create_small_table(spark, values, "lang string, text string")
    predictions_df = identify_languages(
        corpus_df, fit_language_model(corpus_df, SETTINGS)
    )
    assert predictions_df.filter("lang <> lang_pred OR rejected").count() == 0


def test_training_excerpt_size_is_configurable(training, model):
    short_excerpt_model = fit_language_model(
        training, replace(SETTINGS, excerpts=2, excerpt_subwords=8)
    )
    assert 0 < short_excerpt_model.familiar.sum() < model.familiar.sum()


def test_unknown_script_is_rejected_but_assigned_a_known_language(spark, model):
    (row,) = identify_languages(
        make_documents(spark, [(1, random_text(1, 200, "абвгдежз"))]), model
    ).collect()
    assert row.rejected and row.lang_pred in ALPHABETS


def test_language_is_undetermined_iff_text_has_no_letters(spark, model):
    for row in identify_languages(
        make_documents(spark, [(None, text) for text in EDGE_CASE_TEXTS]), model
    ).collect():
        assert 0 <= row.score <= 1
        has_letter = any(character.isalpha() for character in row.text or "")
        assert ((row.lang_pred, row.score, row.rejected) == ("und", 0, True)) == (
            not has_letter
        )


def test_prediction_does_not_truncate_long_text(spark, model):
    text = (
        random_text(1, 20_000, ALPHABETS["aa"])
        + " "
        + random_text(2, 400_000, ALPHABETS["cc"])
    )
    assert rows(
        identify_languages(make_documents(spark, [(1, text)]), model), "lang_pred"
    ) == [("cc",)]


def test_model_is_independent_of_partitioning(training, model, as_if_large):
    refitted_model = fit_language_model(training.repartition(5), SETTINGS)
    assert (
        np.array_equal(refitted_model.logits, model.logits)
        and refitted_model.calibration == model.calibration
    )


def test_learns_rare_languages_despite_class_imbalance(spark, training):
    majority_df = make_labelled_texts(spark, range(2000), 10).filter("lang = 'aa'")
    assert fit_language_model(
        training.union(majority_df), replace(SETTINGS, max_documents=40)
    ).languages == (*ALPHABETS,)


def test_filter_preserves_identified_rows_without_shuffle(spark, model):
    values = [(1, random_text(1, 30, ALPHABETS["bb"]), "mine")] * 2 + [
        (2, None, "mine")
    ]
    df = with_clashing_columns(
        create_small_table(spark, values, "doc_id bigint, text string, rejected string")
    )
    filtered_df = drop_unidentified(df, model)
    assert filtered_df.columns == df.columns and rows(filtered_df) == rows(
        df.filter("doc_id = 1")
    )
    assert "Exchange" not in physical_plan(filtered_df)


def test_empty_model_rejects_only_texts_without_letters(spark, training):
    empty_model = fit_language_model(training.limit(0), SETTINGS)
    predictions_df = identify_languages(
        make_documents(spark, [(1, "abc"), (2, "1")]), empty_model
    )
    assert rows(predictions_df, "doc_id", "lang_pred", "rejected") == [
        (1, "und", False),
        (2, "und", True),
    ]


def test_query_is_accurate_on_held_out_documents(spark, sample_dir):
    predictions_df = document_languages(spark, sample_dir).join(
        read_table(spark, sample_dir, "documents"), "doc_id"
    )
    held_out = predictions_df.filter("held_out").collect()
    assert len(held_out) > 40
    assert np.mean([row.lang == row.lang_pred for row in held_out]) > 0.95
