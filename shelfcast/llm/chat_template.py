"""Declarative chat templates that define turn markers, loss masking and the allowed turn order."""

import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

INVALID = "invalid"


@dataclass(frozen=True)
class RoleFormat:
    """The markers around a turn, and whether its text and closing marker are included in the training loss."""

    opening: str
    closing: str
    train_text: bool = False
    train_closing: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """A template that renders a conversation as ``begin`` followed by each turn in its role's format.

    A role missing from ``roles`` is rendered as ``other.opening``, its name, ``name_end``, the text and
    ``other.closing``.

    ``transitions`` defines a finite-state machine, mapping each state and allowed role to the next state. The first
    state is the initial state, and a disallowed role leads permanently to ``invalid``. ``complete`` holds the
    accepting states.

    Markers inside text are escaped with a backslash after their first character, and backslashes are doubled. For
    this to be reversible, no marker may be a prefix of another, and no marker's first character may appear at a
    later position in any marker.
    """

    begin: str
    roles: Mapping[str, RoleFormat]
    other: RoleFormat
    name_end: str
    transitions: Mapping[str, Mapping[str, str]]
    complete: frozenset[str]

    def __post_init__(self):
        reserved = {"\\", *(marker[:1] for marker in self.markers)}
        for marker in self.markers:
            is_prefix = any(
                other != marker and other.startswith(marker) for other in self.markers
            )
            if (
                len(marker) < 2
                or marker[0] == "\\"
                or reserved & set(marker[1:])
                or is_prefix
            ):
                raise ValueError(f"The marker {marker!r} cannot be escaped reversibly")
        if any(self.markers.count(fmt.opening) > 1 for fmt in self.formats):
            raise ValueError(
                "Each role needs an opening marker that serves nothing else"
            )
        target_states = {
            state
            for next_states in self.transitions.values()
            for state in next_states.values()
        }
        if (
            not self.transitions
            or INVALID in self.transitions
            or not target_states | self.complete <= set(self.transitions)
        ):
            raise ValueError(
                f"Every state needs an entry in the transitions, and none may be called {INVALID!r}"
            )

    @property
    def formats(self) -> list[RoleFormat]:
        """All role formats, with the fallback format last."""
        return [*self.roles.values(), self.other]

    @property
    def markers(self) -> list[str]:
        """All marker strings used by the template."""
        return [
            self.begin,
            self.name_end,
            *(marker for fmt in self.formats for marker in (fmt.opening, fmt.closing)),
        ]

    @property
    def states(self) -> list[str]:
        """All states, starting with the initial state."""
        return [*self.transitions, INVALID]

    def moves(self, role: Column) -> Column:
        """Return the role's transition array, which maps each state index to the next state index."""
        states = self.states

        def build_transitions(name: str | None) -> Column:
            return F.lit(
                [
                    states.index(self.transitions.get(state, {}).get(name, INVALID))
                    for state in states
                ]
            )

        known_roles = sorted(
            {name for next_states in self.transitions.values() for name in next_states}
        )
        return F.coalesce(
            *(F.when(role == name, build_transitions(name)) for name in known_roles),
            build_transitions(None),
        )

    def segments(self, role: Column, text: Column) -> Column:
        """Render a turn as three segments of ``text`` and ``loss``: header, escaped text and closing marker."""

        def build_segments(fmt: RoleFormat, header: Column) -> Column:
            parts = (
                (header, False),
                (self.escape(text), fmt.train_text),
                (F.lit(fmt.closing), fmt.train_closing),
            )
            return F.array(*(segment(*part) for part in parts))

        fallback_header = F.concat(
            F.lit(self.other.opening), self.escape(role), F.lit(self.name_end)
        )
        role_cases = (
            F.when(role == name, build_segments(fmt, F.lit(fmt.opening)))
            for name, fmt in self.roles.items()
        )
        return F.coalesce(*role_cases, build_segments(self.other, fallback_header))

    def escape(self, text: Column) -> Column:
        """Escape all markers and backslashes in the text."""
        return F.regexp_replace(
            text, rf"(?s)\\|(?={_markers_regex(self.markers)}).", r"$0\\"
        )

    def unescape(self, text: Column) -> Column:
        """Reverse ``escape`` to restore the original text."""
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted conversation into the ``role`` and ``text`` of each turn."""

        def strip_markers(turn: Column, fmt: RoleFormat) -> Column:
            return F.substr(
                turn,
                F.lit(len(fmt.opening) + 1),
                F.length(turn) - len(fmt.opening + fmt.closing),
            )

        def parse_turn(turn: Column) -> Column:
            def build_turn(role: Column, text: Column) -> Column:
                return F.struct(role.alias("role"), self.unescape(text).alias("text"))

            name, text = (
                F.substring_index(strip_markers(turn, self.other), self.name_end, side)
                for side in (1, -1)
            )
            role_cases = (
                F.when(
                    turn.startswith(fmt.opening),
                    build_turn(F.lit(role), strip_markers(turn, fmt)),
                )
                for role, fmt in self.roles.items()
            )
            return F.coalesce(*role_cases, build_turn(self.unescape(name), text))

        parts = F.split(
            formatted, f"(?={_markers_regex([fmt.opening for fmt in self.formats])})"
        )
        return F.transform(F.filter(parts, lambda _, i: i > 0), parse_turn)


def segment(text: Column, loss: bool) -> Column:
    """Build a struct of formatted text and a flag for whether it is included in the training loss."""
    return F.struct(text.alias("text"), F.lit(loss).alias("loss"))


def _markers_regex(markers: list[str]) -> str:
    return "|".join(map(re.escape, markers))


INSTRUCTION_TEMPLATE = ChatTemplate(
    begin="<s>",
    roles={
        "system": RoleFormat("[SYS]", "[/SYS]"),
        "user": RoleFormat("[INST]", "[/INST]"),
        "assistant": RoleFormat("[ANSWER]", "</s>", train_text=True),
    },
    other=RoleFormat("[ROLE]", "[/TURN]"),
    name_end="[/ROLE]",
    transitions={
        "new": {"system": "instructed", "user": "asked"},
        "instructed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked"},
    },
    complete=frozenset({"answered"}),
)
