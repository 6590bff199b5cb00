"""Tests for URL rules and the gradient-boosted URL classifier, evaluated on unseen sites."""

import random
from itertools import permutations

import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from shelfcast.llm.expressions import entropy
from shelfcast.llm.queries import URL_RULES
from shelfcast.llm.trees import TreeSettings, calibrate_thresholds, read_ensemble
from shelfcast.llm.urls import fit_url_model, classify_urls, label_by_host_words
from shelfcast.sources.tables import create_small_table
from tests.llm.corpus import assert_native_plan, random_text, with_clashing_columns
from tests.support import assert_same_rows, rows


def make_crawl(spark, seeds):
    """Build labelled synthetic URLs: benign sites, spam sites with noisy URLs, and a blocked site that looks benign."""
    values = []
    for seed in seeds:
        name, page = random_text(seed, 2).split()
        number = random.Random(seed).randrange(10**6)
        values += [
            (f"https://www.{name}.example.org/{page}", False),
            (f"https://{name}.example.net/{page}/2", False),
        ]
        values += [
            (
                f"http://{name}-{number}.example.net/{number}/go.php?id={number}&aff=7",
                True,
            )
        ]
        values += [(f"https://www.{name}.example.test/{page}", True)]
    return create_small_table(spark, values, "url string, blocked boolean")


@pytest.fixture(scope="module")
def model(spark):
    invalid_df = create_small_table(
        spark,
        [(None, True), ("http://a.example.org/", None)],
        "url string, blocked boolean",
    )
    return fit_url_model(
        make_crawl(spark, range(150)).union(invalid_df), TreeSettings(trees=4, depth=3)
    )


def test_classifies_unseen_sites_by_lexical_features_and_suffix(spark, model):
    classified_df = classify_urls(make_crawl(spark, range(200, 300)), model, {})
    assert classified_df.filter("blocked <> (verdict = 'block')").count() <= 4
    assert_native_plan(classified_df)


def test_verdicts_match_when_suffix_rates_are_not_broadcast(spark, model, request):
    pages_df = make_crawl(spark, range(140, 160))
    expected = classify_urls(pages_df, model, URL_RULES).toArrow()
    request.getfixturevalue("as_if_large")
    assert_same_rows(classify_urls(pages_df, model, URL_RULES), expected)


def test_longest_matching_rule_takes_precedence(spark, model):
    expected = {
        None: ("", "", None),
        "": ("", "", None),
        "example.org/es/": ("", "", None),
        "http://org/": ("org", "/", "org/"),
        "http://example.org": ("example.org", "", None),
        "http://example.org?/es/": ("example.org", "", None),
        "HTTP://WWW.Example.ORG/es/É#/x": (
            "www.example.org",
            "/es/É",
            "example.org/es/",
        ),
        "http://myexample.org/es/": ("myexample.org", "/es/", "org/"),
        "http://example.org/en/12?a=b://c": (
            "example.org",
            "/en/12",
            "example.org/en/1",
        ),
        "http://example.org/EN/1": ("example.org", "/EN/1", "org/"),
        "a?b://É.com/de/\nx": ("É.com", "/de/\nx", "com/de/"),
        "http://a.com:80/fr/": ("a.com:80", "/fr/", None),
        "http://a.com/fr/"
        + "x/" * 50_000: ("a.com", "/fr/" + "x/" * 50_000, "com/fr/"),
    }
    pages_df = with_clashing_columns(
        create_small_table(
            spark, [(url, "old") for url in expected] * 2, "url string, host string"
        )
    )
    classified_rows = classify_urls(pages_df, model, URL_RULES).collect()
    assert len(classified_rows) == 2 * len(expected)
    for row in classified_rows:
        assert (row.host, row.path, row.rule, row.features) == (
            *expected[row.url],
            "features",
        )
        assert (
            row.verdict == URL_RULES[row.rule]
            if row.rule
            else row.verdict in ("allow", "block")
        )


def test_urls_with_identical_features_do_not_dominate_training_sample(spark):
    # The synthetic paths are anagrams, so each host has far more URLs with identical features than max_examples.
    hosts = {
        "news.example.org": False,
        "wiki.example.com": False,
        "win-big-24.example.net": True,
    }
    paths = ["".join(digits) for digits in permutations("123456")]
    values = [
        (f"https://{host}/en/{path}", blocked)
        for host, blocked in hosts.items()
        for path in paths
    ]
    labelled_df = create_small_table(spark, values, "url string, blocked boolean")
    classified_df = classify_urls(
        labelled_df,
        fit_url_model(labelled_df, TreeSettings(trees=4, depth=3, max_examples=100)),
        {},
    )
    assert set(rows(classified_df, "blocked", "verdict")) == {
        (False, "allow"),
        (True, "block"),
    }


def test_rejects_malformed_rule(spark, model):
    with pytest.raises(ValueError, match="host with a path"):
        classify_urls(make_crawl(spark, []), model, {"org": "allow"})


def test_weak_labels_match_whole_words_in_host(spark):
    urls = [
        "http://free-bets.example.net/",
        "http://alphabets.example.net/casino",
        None,
    ]
    labels_df = label_by_host_words(create_small_table(spark, zip(urls), "url string"))
    assert [row.blocked for row in labels_df.collect()] == [True, False, False]


def test_allows_all_urls_when_training_data_is_empty(spark):
    classified_df = classify_urls(
        make_crawl(spark, [1]), fit_url_model(make_crawl(spark, [])), {}
    )
    assert set(rows(classified_df, "verdict")) == {("allow",)}


def test_entropy_is_in_bits_per_character(spark):
    texts_df = create_small_table(
        spark, zip(["", "aaa", "abab", "ab😀d"]), "text string"
    )
    assert [
        row[0] for row in texts_df.select(entropy(F.col("text"))).collect()
    ] == pytest.approx([0, 0, 1, 2])


def test_ensemble_expression_matches_spark_ml_probabilities(spark):
    points_df = spark.range(400).select(
        F.array(F.sin("id") * 1e-5, F.cos(F.col("id") * 3)).alias("values")
    )
    label = (F.col("values")[0] * F.col("values")[1] > 1e-6).cast("double")
    points_df = points_df.withColumns(
        {"features": array_to_vector("values"), "label": label}
    )
    gbt_model = GBTClassifier(maxIter=3, maxDepth=3).fit(points_df)
    difference = (
        read_ensemble(gbt_model).probability(F.col("values"))
        - vector_to_array("probability")[1]
    )
    assert (
        gbt_model.transform(points_df).agg(F.max(F.abs(difference))).first()[0] < 1e-12
    )


def test_threshold_decreases_as_false_negative_cost_increases(spark):
    values = (
        [("a", 0.105, False)] * 9
        + [("a", 0.305, False)] * 2
        + [("a", 0.305, True), ("a", 1.0, True)]
    )
    scored_df = create_small_table(
        spark,
        [*values, ("b", 0.9, False)],
        "kind string, probability double, label boolean",
    )
    assert calibrate_thresholds(scored_df, miss_cost=1) == {"a": 0.65, "b": 0.5}
    assert calibrate_thresholds(scored_df, miss_cost=3) == {"a": 0.21, "b": 0.5}
