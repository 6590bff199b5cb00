"""Detect and redact personal data (PII) by generating candidate spans and classifying them with boosted trees.

Email addresses, IPv4 addresses, card numbers and international phone numbers are validated by rules. Ambiguous
kinds (see ``span_candidates``) are scored on format and context features and compared with a threshold calibrated
per kind. Detection and redaction run as one expression of built-in functions per document, with no shuffle.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.expressions import let, prefix_scan
from shelfcast.llm.span_candidates import (
    KINDS,
    RULE_KINDS,
    find_candidates,
    candidate_features,
)
from shelfcast.llm.trees import (
    BoostedTrees,
    TreeSettings,
    calibrate_thresholds,
    fit_trees,
)
from shelfcast.sources.scratch import materialize, scratch_scope

SPAN_TREES = TreeSettings(trees=12, depth=6)

_CALIBRATION_STRIDE = 4
_UTF32_BYTES = 4


@dataclass(frozen=True)
class SpanModel:
    """Boosted trees and the minimum probability, per kind, for classifying a candidate as personal data."""

    trees: BoostedTrees
    thresholds: Mapping[str, float]


@scratch_scope()
def fit_span_model(
    labelled: DataFrame, settings: TreeSettings = SPAN_TREES, miss_cost: float = 2.0
) -> SpanModel:
    """Train on rows of ``text`` and ground-truth ``spans`` (``kind``, ``start``, ``end``; null means no spans).

    A candidate is positive if it exactly matches a labelled span. A quarter of the texts is held out to calibrate
    the thresholds, with a false negative costing ``miss_cost`` times as much as a false positive. A kind with no
    candidates in the held-out set is never selected.
    """
    candidates = labelled.select(
        "text", "spans", F.explode(find_candidates(F.col("text"))).alias("candidate")
    )
    candidate = F.col("candidate")
    kind = F.lit(list(KINDS))[candidate["kind"]]

    def matches_candidate(span: Column) -> Column:
        return (
            (span["kind"] == kind)
            & (span["start"] == candidate["start"])
            & (span["end"] == candidate["end"])
        )

    examples = materialize(
        candidates.filter(~kind.isin(*RULE_KINDS)).select(
            kind.alias("kind"),
            candidate_features(candidate).alias("features"),
            F.coalesce(F.exists("spans", matches_candidate), F.lit(False)).alias(
                "label"
            ),
            (
                F.pmod(F.xxhash64(F.lit(settings.seed), "text"), _CALIBRATION_STRIDE)
                == 0
            ).alias("held_out"),
        )
    )
    trees = fit_trees(examples.filter(~F.col("held_out")), settings)
    scored = examples.filter("held_out").withColumn(
        "probability", let(F.col("features"), trees.probability)
    )
    return SpanModel(trees, calibrate_thresholds(scored, miss_cost))


def find_personal_data(documents: DataFrame, model: SpanModel) -> DataFrame:
    """Scan each full ``text`` for personal data and add the ``spans`` and ``redacted`` columns.

    Each span has a ``kind``, ``start`` and ``end`` (zero-based code points, end exclusive) and a ``probability``,
    which is 1 for rule-based kinds. Spans are sorted by kind in ``KINDS`` order, then by start. Rule-based spans are
    always kept, even if they overlap; a model-scored span is dropped if another span contains it. Redaction replaces
    each group of overlapping spans with the kind of the first, e.g. ``<EMAIL>``. Null text is treated as empty.
    All rows, including duplicates, are returned with their other columns; empty input yields no rows.
    """
    with_spans = documents.withColumn(
        "spans", _select_spans(find_candidates(F.col("text")), model)
    )
    return with_spans.withColumn(
        "redacted", redact(F.coalesce("text", F.lit("")), F.col("spans"))
    )


def redact(text: Column, spans: Column) -> Column:
    """Replace each group of overlapping spans in the text with a placeholder."""

    def replace_spans(sorted_spans: Column, utf32: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # Also decode the preceding character, because the decoder drops a leading byte-order mark.
            segment = F.substr(
                utf32, start * _UTF32_BYTES + 1, (end - start + 1) * _UTF32_BYTES
            )
            return F.substr(F.decode(segment, "UTF-32"), F.lit(2))

        def render_segment(span: Column) -> Column:
            return F.concat(
                slice_text(span["reach"], span["start"]),
                F.lit("<"),
                F.upper(span["kind"]),
                F.lit(">"),
            )

        segments = F.transform(
            F.filter(sorted_spans, lambda span: span["start"] >= span["reach"]),
            render_segment,
        )
        return F.concat(
            F.array_join(segments, ""),
            slice_text(F.array_max(sorted_spans["end"]), F.length(text)),
        )

    # UTF-32 is fixed-width, so a substring can be located without scanning the preceding text.
    utf32 = F.encode(F.concat(F.lit(" "), F.make_valid_utf8(text)), "UTF-32")
    redacted = let(
        _with_running_max_end(spans),
        lambda sorted_spans: let(
            utf32, lambda encoded: replace_spans(sorted_spans, encoded)
        ),
    )
    return F.when(F.size(spans) > 0, redacted).otherwise(text)


def _select_spans(candidates: Column, model: SpanModel) -> Column:
    kinds = F.lit(list(KINDS))
    thresholds = F.lit(
        [
            0.0 if kind in RULE_KINDS else model.thresholds.get(kind, float("inf"))
            for kind in KINDS
        ]
    )

    def is_rule_based(span: Column) -> Column:
        return kinds[span["kind"]].isin(*RULE_KINDS)

    def score(candidate: Column) -> Column:
        probability = let(candidate_features(candidate), model.trees.probability)
        return _build_span(
            candidate,
            candidate["kind"],
            F.when(is_rule_based(candidate), 1.0).otherwise(probability),
        )

    accepted = F.filter(
        F.transform(candidates, score),
        lambda span: span["probability"] >= thresholds[span["kind"]],
    )
    selected = F.filter(
        _with_running_max_end(accepted),
        lambda span: is_rule_based(span) | (span["end"] > span["reach"]),
    )
    by_kind = F.sort_array(
        F.transform(
            selected, lambda span: _build_span(span, span["kind"], span["probability"])
        )
    )
    return F.transform(
        by_kind,
        lambda span: _build_span(span, kinds[span["kind"]], span["probability"]),
    )


def _build_span(bounds: Column, kind: Column, probability: Column) -> Column:
    start = bounds["start"].alias("start")
    end = bounds["end"].alias("end")
    return F.struct(kind.alias("kind"), start, end, probability.alias("probability"))


def _with_running_max_end(spans: Column) -> Column:
    """Sort spans by start, then descending length and probability, and add ``reach``, the max end of prior spans."""

    def sort_key(span: Column) -> Column:
        keys = (
            span["start"].alias("start"),
            (-span["end"]).alias("longer"),
            (-span["probability"]).alias("surer"),
        )
        return F.struct(*keys, span.alias("span"))

    def add_max_end(sorted_spans: Column) -> Column:
        max_ends = F.concat(F.lit([0]), prefix_scan(sorted_spans["end"], F.greatest))
        return let(
            max_ends,
            lambda ends: F.transform(
                sorted_spans, lambda span, i: span.withField("reach", ends[i])
            ),
        )

    return let(F.sort_array(F.transform(spans, sort_key))["span"], add_max_end)
