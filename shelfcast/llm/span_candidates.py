"""Candidate generation and feature extraction for personal data (PII) spans.

All patterns run in linear time without growing the stack: they match only from the start of a run of their
characters, and use possessive quantifiers to prevent backtracking into repeated groups.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.llm.expressions import count_chars, entropy, let, prefix_scan, char_ratio

_CONTEXT_CHARACTERS = 32

# Control characters that no pattern matches. The first delimits matches; the second replaces it in the input text.
_FENCE, _NOT_A_FENCE = "\x01", "\x02"

# Context keywords that indicate each model-scored kind of personal data, or non-sensitive numbers and codes.
_CUES = {
    "mailbox": "mail|write to|contact|reach",
    "telephone": "tel|phone|call|mobile|fax|dial",
    "identity": "ssn|social security|taxpayer|tax id",
    "account": "iban|account|card|amex|visa|pay",
    "network": "ipv6|mac|address|client",
    "secret": "password|passwd|secret|token|key|bearer",
}
_HARMLESS_CUES = "order|invoice|isbn|sku|part|ref|ticket|version|commit|sha|md5|checksum|uuid|pages|total|price"


def digits_of(value: Column) -> Column:
    """Strip all non-digit characters from the value."""
    return F.regexp_replace(value, "[^0-9]+", "")


def passes_luhn(value: Column) -> Column:
    """Check that the value has 1 to 19 digits and that the last is a valid Luhn check digit."""

    def weight_digit(digit: Column, i: Column) -> Column:
        return (
            F.ascii(
                F.when(
                    i % 2 == 1, F.translate(digit, "0123456789", "0246813579")
                ).otherwise(digit)
            )
            - 48
        )

    def is_valid(digits: Column) -> Column:
        total = F.aggregate(
            F.transform(F.split(F.reverse(digits), ""), weight_digit),
            F.lit(0),
            lambda a, b: a + b,
        )
        return F.length(digits).between(1, 19) & (total % 10 == 0)

    return let(digits_of(value), is_valid)


def _has_valid_octets(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


@dataclass(frozen=True)
class CandidateGenerator:
    """Finds the leftmost non-overlapping matches of ``pattern`` in texts that pass the cheaper ``hint`` regex.

    If ``rule`` is set, it alone determines whether a match is personal data. Otherwise the model scores the match.
    """

    kind: str
    hint: str
    pattern: str
    rule: Callable[[Column], Column] | None = None


GENERATORS = (
    CandidateGenerator(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
    ),
    CandidateGenerator(
        "ip", "[0-9]", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _has_valid_octets
    ),
    CandidateGenerator("card", "[0-9]", r"[0-9](?:[ -]?[0-9]){15,}+", passes_luhn),
    CandidateGenerator(
        "phone",
        "[0-9]",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: count_chars(value, "0-9").between(8, 15),
    ),
    CandidateGenerator(
        "telephone",
        "[0-9]",
        r"(?<![0-9A-Za-z])(?:\([0-9]{2,5}\) ?)?[0-9](?:[ ./-]?[0-9]){6,}+",
    ),
    CandidateGenerator(
        "identity",
        "[0-9]",
        r"(?<![0-9A-Za-z])[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}(?![0-9A-Za-z])",
    ),
    CandidateGenerator(
        "account",
        "[0-9]",
        r"(?<![0-9A-Za-z])(?:[A-Z]{2}[0-9]{2}(?: ?[A-Z]{4})?|[0-9]{3})(?:[ -]?[0-9]){10,}+",
    ),
    CandidateGenerator(
        "network",
        "[0-9]",
        r"(?<![0-9A-Za-z:])[0-9A-Fa-f]{1,4}+(?:::?[0-9A-Fa-f]{1,4}+){2,7}+(?![0-9A-Za-z])",
    ),
    CandidateGenerator(
        "secret", "[0-9]", r"(?<![0-9A-Za-z_-])(?=[A-Za-z_-]*+[0-9])[0-9A-Za-z_-]{12,}+"
    ),
    CandidateGenerator(
        "mailbox",
        r"[ \[(]at[ \])]",
        r"(?<![A-Za-z0-9._-])[A-Za-z0-9._-]++(?: at | ?[\[(]at[\])] ?)[A-Za-z0-9-]++"
        r"(?:(?: dot | ?[\[(]dot[\])] ?|\.)[a-z]{2,}+)++",
    ),
)
KINDS = tuple(generator.kind for generator in GENERATORS)
RULE_KINDS = tuple(generator.kind for generator in GENERATORS if generator.rule)


def find_candidates(text: Column) -> Column:
    """Return all candidate spans in a text, excluding matches that fail their rule. Different kinds may overlap.

    Each candidate has a ``kind`` (an index into ``KINDS``), ``start`` and ``end`` in code points, its ``value``, and
    the context ``before`` and ``after`` it, which never extends into an adjacent match of the same kind.
    """

    def run_generators(sanitized: Column) -> Column:
        matches_by_hint = [
            F.when(
                sanitized.rlike(hint),
                F.concat(*(_find_matches(sanitized, gen) for gen in group)),
            ).otherwise(F.array())
            for hint, group in groupby(GENERATORS, lambda generator: generator.hint)
        ]
        return F.concat(*matches_by_hint)

    return let(
        F.replace(F.coalesce(text, F.lit("")), F.lit(_FENCE), F.lit(_NOT_A_FENCE)),
        run_generators,
    )


def candidate_features(candidate: Column) -> Column:
    """Return a candidate's format and context features as an array of doubles."""
    value = candidate["value"]
    before = F.lower(candidate["before"])
    after = candidate["after"]
    cue_patterns = F.lit(
        [_preceding_cue_regex(_CUES.get(kind, kind)) for kind in KINDS]
    )
    groups = F.split(value, "[^0-9A-Za-z]+")
    features = [
        *(candidate["kind"] == KINDS.index(kind) for kind in _CUES),
        F.length(value),
        count_chars(value, "0-9"),
        *(char_ratio(value, char_class) for char_class in ("0-9", "A-Z", "g-z")),
        *(count_chars(value, char_class) for char_class in (".", "-", r"(\[")),
        F.size(groups),
        *(F.length(F.element_at(groups, i)) for i in (1, -1)),
        entropy(value),
        passes_luhn(value),
        value.rlike(r"\bdot\b"),
        F.regexp_like(before, cue_patterns[candidate["kind"]]),
        before.rlike(_preceding_cue_regex(_HARMLESS_CUES)),
        before.rlike(r"[=:] ?[\"']?\z"),
        before.rlike(r"[0-9+$][ .,-]?\z") | after.rlike(r"^[.,:-][0-9]"),
    ]
    return F.array(*(feature.cast("double") for feature in features))


def _preceding_cue_regex(cues: str) -> str:
    return rf"(?<![a-z])(?:{cues}).{{0,14}}\z"


def _find_matches(text: Column, generator: CandidateGenerator) -> Column:
    """Find a generator's matches. Spark cannot list match offsets, so split at the matches and sum the lengths."""

    def build_candidates(segments: Column, ends: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(1), F.size(segments) - 2, F.lit(2)),
            lambda i: F.struct(
                F.lit(KINDS.index(generator.kind)).alias("kind"),
                ends[i - 1].alias("start"),
                ends[i].alias("end"),
                segments[i].alias("value"),
                F.right(segments[i - 1], F.lit(_CONTEXT_CHARACTERS)).alias("before"),
                F.left(segments[i + 1], F.lit(_CONTEXT_CHARACTERS)).alias("after"),
            ),
        )

    def locate_matches(segments: Column) -> Column:
        lengths = F.transform(segments, lambda segment: F.length(segment))
        return let(
            prefix_scan(lengths, lambda a, b: a + b),
            lambda ends: build_candidates(segments, ends),
        )

    matches = let(
        F.split(
            F.regexp_replace(text, generator.pattern, f"{_FENCE}$0{_FENCE}"), _FENCE
        ),
        locate_matches,
    )
    if generator.rule:
        matches = F.filter(matches, lambda match: generator.rule(match["value"]))
    return F.when(text.rlike(generator.pattern), matches).otherwise(F.array())
