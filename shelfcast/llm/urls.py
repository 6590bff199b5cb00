"""URL filtering with explicit allow/block rules, falling back to boosted trees on lexical features.

Implemented entirely with built-in Spark functions.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.expressions import ascii_lower, count_chars, entropy, let, char_ratio
from shelfcast.llm.trees import (
    BoostedTrees,
    TreeSettings,
    calibrate_thresholds,
    fit_trees,
)
from shelfcast.operators.lookup import join_lookup
from shelfcast.sources.scratch import materialize, scratch_scope

ALLOW, BLOCK = "allow", "block"

# Hostname keywords that indicate gambling, adult, pharmacy, advertising and link-farm sites.
ABUSE_WORDS = (
    "ads",
    "adult",
    "bet",
    "bets",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)

_SUFFIXES = ("extension", "last_label", "last_two_labels", "last_three_labels")
_PRIOR_URLS = 5
_FOLDS = 10
_HISTORY_FOLDS = (0, 1, 2)
_CALIBRATION_FOLDS = (3, 4)


@dataclass(frozen=True)
class UrlModel:
    """A tree ensemble, its probability threshold for blocking, and a materialized table of block rates per suffix."""

    trees: BoostedTrees
    threshold: float
    suffix_rates: DataFrame


def host_of(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` to ``/``, ``?`` or ``#``. Empty without ``://``."""
    return ascii_lower(F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1))


def path_of(url: Column) -> Column:
    """Extract the path, from the end of the host to ``?`` or ``#``. Empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://[^/?#]*([^?#]*)", 1)


def label_by_host_words(
    pages_df: DataFrame, keywords: Sequence[str] = ABUSE_WORDS
) -> DataFrame:
    """Generate weak labels for an unlabelled crawl: a ``url`` is ``blocked`` if a word in its host is a keyword."""
    host_words = F.split(host_of(F.col("url")), "[^a-z]+")
    return pages_df.select(
        "url", F.arrays_overlap(host_words, F.lit(list(keywords))).alias("blocked")
    )


def fit_url_model(
    labels_df: DataFrame,
    settings: TreeSettings = TreeSettings(),
    miss_cost: float = 1.0,
) -> UrlModel:
    """Train on ``url`` and the boolean ``blocked`` label, after dropping duplicates and rows with nulls.

    To avoid target leakage, suffix rates, tree training and threshold calibration use disjoint folds. Half of the
    domains are masked from those rates, so the trees learn to classify unseen domains by their lexical features.
    The returned model's rates cover all labelled URLs. With no labelled URLs, the model allows everything.
    """
    labels_df = labels_df.select("url", "blocked").dropna().distinct()
    suffix_rates_df = materialize(_suffix_rates(labels_df))
    fold = F.pmod(F.xxhash64(F.lit(settings.seed), "url"), _FOLDS)
    with scratch_scope():
        is_masked = F.col("kind").isin(*_SUFFIXES[2:]) & (
            F.xxhash64(F.lit(settings.seed), "suffix") < 0
        )
        history_rates_df = materialize(
            _suffix_rates(labels_df.filter(fold.isin(*_HISTORY_FOLDS))).filter(
                ~is_masked
            )
        )
        examples_df = _with_features(
            labels_df.filter(~fold.isin(*_HISTORY_FOLDS)), history_rates_df
        )
        held_out = fold.isin(*_CALIBRATION_FOLDS).alias("held_out")
        url_hash = F.xxhash64("url").alias("url_hash")
        examples_df = materialize(
            examples_df.select(
                "features", F.col("blocked").alias("label"), held_out, url_hash
            )
        )
        trees = fit_trees(
            examples_df.filter(~F.col("held_out")), settings, drawn_by="url_hash"
        )
        score_cols = {
            "kind": F.lit("url"),
            "probability": let(F.col("features"), trees.probability),
        }
        thresholds = calibrate_thresholds(
            examples_df.filter("held_out").withColumns(score_cols), miss_cost
        )
    return UrlModel(trees, thresholds.get("url", 0.5), suffix_rates_df)


def classify_urls(
    pages_df: DataFrame, model: UrlModel, rules: Mapping[str, str]
) -> DataFrame:
    """Classify each ``url``, adding ``host``, ``path``, ``rule``, ``block_probability`` and ``verdict`` columns.

    ``rules`` maps a host and path prefix, such as ``example.org/en/``, to ``allow`` or ``block``. A rule matches its
    host and all subdomains. The longest matching rule takes precedence, with ties broken by the longer host.
    If none matches, ``rule`` is null and the model's prediction is used. Null URLs are treated as empty. All rows,
    including duplicates, are returned with their other columns; empty input produces empty output.
    """
    if not all(
        "/" in rule and verdict in (ALLOW, BLOCK) for rule, verdict in rules.items()
    ):
        raise ValueError(
            f"A rule is a host with a path, such as 'org/', and says '{ALLOW}' or '{BLOCK}'"
        )
    host, path = F.col("host"), F.col("path")
    rule_matches = [F.lit(None).cast("struct<rule: string, verdict: string>")]
    for rule in sorted(
        rules, key=lambda rule: (len(rule), rule.index("/")), reverse=True
    ):
        rule_host = rule[: rule.index("/")]
        rule_path = rule[rule.index("/") :]
        is_match = (
            (host == rule_host) | host.endswith(f".{rule_host}")
        ) & path.startswith(rule_path)
        rule_matches.append(
            F.when(
                is_match,
                F.struct(
                    F.lit(rule).alias("rule"), F.lit(rules[rule]).alias("verdict")
                ),
            )
        )

    df = _with_features(
        pages_df.select("url", F.struct("*").alias("page")), model.suffix_rates
    ).withColumns(
        {
            "fitting": F.coalesce(*rule_matches),
            "block_probability": let(F.col("features"), model.trees.probability),
        }
    )
    prediction = F.when(F.col("block_probability") >= model.threshold, BLOCK).otherwise(
        ALLOW
    )
    df = df.withColumns(
        {
            "rule": F.col("fitting.rule"),
            "verdict": F.coalesce("fitting.verdict", prediction),
        }
    )
    added_cols = ["host", "path", "rule", "block_probability", "verdict"]
    return df.withColumn("page", F.col("page").dropFields(*added_cols)).select(
        "page.*", *added_cols
    )


def _with_url_parts(urls_df: DataFrame) -> DataFrame:
    """Add ``host``, ``path`` and one column for each kind of suffix."""
    suffixes = [
        ascii_lower(F.regexp_extract("path", r"\.([A-Za-z0-9]{1,8})\z", 1)),
        *(F.substring_index("host", ".", -num_labels) for num_labels in (1, 2, 3)),
    ]
    parts = {"host": host_of(F.col("url")), "path": path_of(F.col("url"))}
    return urls_df.withColumns(parts).withColumns(
        dict(zip(_SUFFIXES, suffixes, strict=True))
    )


def _suffix_rates(labels_df: DataFrame) -> DataFrame:
    """Compute the block rate per suffix, smoothed towards 0 for rare ones. Omit suffixes with no blocked URLs."""
    suffixes_df = _with_url_parts(labels_df).unpivot(
        "blocked", list(_SUFFIXES), "kind", "suffix"
    )
    rate = F.count_if("blocked") / (F.count("*") + _PRIOR_URLS)
    return (
        suffixes_df.groupBy("kind", "suffix")
        .agg(rate.alias("rate"))
        .filter(F.col("rate") > 0)
    )


def _with_features(urls_df: DataFrame, suffix_rates_df: DataFrame) -> DataFrame:
    urls_df = _with_url_parts(urls_df)
    for kind in _SUFFIXES:
        rates_df = suffix_rates_df.filter(F.col("kind") == kind).select(
            "suffix", F.col("rate").alias(f"{kind}_rate")
        )
        urls_df = join_lookup(
            urls_df, rates_df, {"suffix": F.col(kind)}, "left", spread="url"
        )
    url = F.coalesce("url", F.lit(""))
    host = F.col("host")
    path = F.col("path")
    query = F.regexp_extract(url, r"^[^?#]*(\?[^#]*)", 1)
    features = [
        *(F.length(part) for part in (url, host, path, query)),
        count_chars(path, "/"),
        count_chars(host, "."),
        count_chars(host, "-"),
        count_chars(url, "%@"),
        *(char_ratio(part, "0-9") for part in (host, path)),
        *(entropy(part) for part in (host, path)),
        count_chars(query, "?&"),
        F.regexp_count(query, F.lit("[?&](?:utm_|aff|ref=|click)")),
        *(F.coalesce(f"{kind}_rate", F.lit(0.0)) for kind in _SUFFIXES),
    ]
    return urls_df.withColumn("features", F.array(*features).cast("array<double>"))
