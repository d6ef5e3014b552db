"""Chat templates that define how conversations are rendered as text and which turn orders are valid."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickloom.llm.expressions import or_empty

REJECTED = "rejected"

_ESCAPE = "&"


@dataclass(frozen=True)
class TurnFormat:
    """The control strings around a turn's text, and whether the text and closing count toward the training loss."""

    opening: str
    closing: str
    learn_text: bool = False
    learn_closing: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """A format for each role, and a finite-state machine over the roles.

    ``transitions`` maps each state and role to the next state; its first key is the initial state. Any undefined
    transition leads to the absorbing state ``rejected``. A turn with an unknown role is rendered in the ``other``
    format, as the role name, ``name_end`` and the text. Control strings inside text are escaped as ``&1;``, ``&2;``
    and so on, and ``&`` itself as ``&0;``.
    """

    begin: str
    roles: Mapping[str, TurnFormat]
    other: TurnFormat
    name_end: str
    transitions: Mapping[str, Mapping[str, str]]
    complete_states: tuple[str, ...]

    def __post_init__(self) -> None:
        """Validate that the template's output can be parsed unambiguously."""
        closings = [fmt.closing for fmt in self._formats] + [self.name_end]
        openings = {self.begin, *(fmt.opening for fmt in self._formats), ""}
        if len(set(closings)) < len(closings) or openings.intersection(closings):
            raise ValueError(
                "Each closing, and the end of a name, must be a control string of its own."
            )
        if any(re.search(f"{_ESCAPE}|^[0-9;]", control) for control in self.controls):
            raise ValueError(
                f"A control string cannot hold {_ESCAPE} or start with a digit or a semicolon."
            )
        for left, right in product(self.controls, repeat=2):
            is_substring = left != right and left in right
            if is_substring or any(
                right.startswith(left[offset:]) for offset in range(1, len(left))
            ):
                raise ValueError(f"The control strings {left} and {right} overlap.")

    @property
    def controls(self) -> list[str]:
        """All control strings."""
        delimiters = [
            text for fmt in self._formats for text in (fmt.opening, fmt.closing)
        ]
        return list(
            dict.fromkeys(
                text for text in (self.begin, self.name_end, *delimiters) if text
            )
        )

    @property
    def states(self) -> list[str]:
        """All states, with the initial state first."""
        target_states = [
            state
            for targets_by_role in self.transitions.values()
            for state in targets_by_role.values()
        ]
        return list(dict.fromkeys([*self.transitions, *target_states, REJECTED]))

    @property
    def _formats(self) -> list[TurnFormat]:
        return [*self.roles.values(), self.other]

    @property
    def _escapes(self) -> list[tuple[Column, Column]]:
        return [
            (F.lit(raw), F.lit(f"{_ESCAPE}{index};"))
            for index, raw in enumerate([_ESCAPE, *self.controls])
        ]

    def next_state(self, state: Column, role: Column) -> Column:
        """Return the next state for the given state and role."""
        transition_expr = F.when(state == REJECTED, REJECTED)
        for source, targets_by_role in self.transitions.items():
            for role_name, target in targets_by_role.items():
                transition_expr = transition_expr.when(
                    (state == source) & (role == role_name), target
                )
        return transition_expr.otherwise(REJECTED)

    def escape(self, text: Column) -> Column:
        """Replace control strings and the escape character with their escape sequences."""
        return reduce(
            lambda result, pair: F.replace(result, *pair), self._escapes, text
        )

    def unescape(self, text: Column) -> Column:
        """Restore text escaped by :meth:`escape`."""
        return reduce(
            lambda result, pair: F.replace(result, *reversed(pair)),
            reversed(self._escapes),
            text,
        )

    def segments(self, role: Column, escaped_text: Column) -> Column:
        """Render a turn as opening, text and closing segments, each with its ``loss`` flag."""

        def render_turn(fmt: TurnFormat, opening: Column) -> Column:
            closing = segment(F.lit(fmt.closing), fmt.learn_closing)
            return F.array(
                segment(opening), segment(escaped_text, fmt.learn_text), closing
            )

        result = render_turn(
            self.other,
            F.concat(
                F.lit(self.other.opening), self.escape(role), F.lit(self.name_end)
            ),
        )
        for role_name, fmt in self.roles.items():
            result = F.when(
                role == role_name, render_turn(fmt, F.lit(fmt.opening))
            ).otherwise(result)
        return result

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted conversation, or one of its parts, into the ``role`` and ``text`` of each turn."""

        def strip_delimiters(turn: Column, fmt: TurnFormat) -> Column:
            return F.substr(
                turn,
                F.lit(len(fmt.opening) + 1),
                F.length(turn) - len(fmt.opening + fmt.closing),
            )

        def parse_turn(turn: Column) -> Column:
            fields = F.split(
                strip_delimiters(turn, self.other), re.escape(self.name_end)
            )
            for role_name, fmt in self.roles.items():
                fields = F.when(
                    turn.endswith(fmt.closing),
                    F.array(F.lit(role_name), strip_delimiters(turn, fmt)),
                ).otherwise(fields)
            return F.transform(fields, self.unescape)

        closing_pattern = "|".join(re.escape(fmt.closing) for fmt in self._formats)
        body = F.regexp_replace(or_empty(formatted), f"^{re.escape(self.begin)}", "")
        turns = F.transform(
            F.regexp_extract_all(body, F.lit(f"(?s).*?(?:{closing_pattern})"), 0),
            parse_turn,
        )
        return F.transform(
            turns,
            lambda fields: F.struct(fields[0].alias("role"), fields[1].alias("text")),
        )


def segment(text: Column, loss: bool = False) -> Column:
    """Build a struct of formatted text and a flag for whether it counts toward the training loss."""
    return F.struct(text.alias("text"), F.lit(loss).alias("loss"))


INSTRUCTION_TEMPLATE = ChatTemplate(
    begin="<s>",
    roles={
        "system": TurnFormat("[SYSTEM]", "[/SYSTEM]"),
        "user": TurnFormat("[INST]", "[/INST]"),
        "assistant": TurnFormat("", "</s>", learn_text=True),
    },
    other=TurnFormat("[ROLE]", "[/ROLE]"),
    name_end="[TEXT]",
    transitions={
        "start": {"system": "instructed", "user": "asked"},
        "instructed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked"},
    },
    complete_states=("answered",),
)
