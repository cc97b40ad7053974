"""A chat template with a deterministic parser and round-trip-verified escaping."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import permutations
from typing import NamedTuple


class Turn(NamedTuple):
    """A parsed turn, with the offsets of its escaped text in the formatted string."""

    role: str
    text: str
    start: int
    end: int


class TemplateSyntaxError(ValueError):
    """Raised when text does not match the template's grammar."""


@dataclass(frozen=True)
class Template:
    """Formats a conversation as zero or more turns of the form ``opener role separator text closer gap``.

    ``escape`` marks the next character as a literal. Openers and closers in content are always escaped, which
    prevents content from injecting additional turns.
    """

    opener: str = "### "
    separator: str = ": "
    closer: str = "</turn>"
    gap: str = "\n"
    escape: str = "\\"

    def __post_init__(self):
        if len(self.escape) != 1 or any(
            a.startswith(b) for a, b in permutations(self._role_controls, 2)
        ):
            raise ValueError(
                "The escape must be one character, and no control string may begin with another"
            )

    def render(self, role: str, text: str) -> tuple[str, Turn]:
        """Return a rendered turn and its parsed form, adding escapes until the content round-trips.

        Control strings found in the content are escaped first. As a fallback, the first character of each control
        string is escaped, to handle content that only forms one in combination with the delimiter that follows it.
        """
        found_controls = [
            control
            for control in self._role_controls
            if control in role or control in text
        ]
        conflicts = [*found_controls, *(control[0] for control in self._role_controls)]
        for count in range(len(conflicts) + 1):
            header = (
                self.opener + self._escaped(role, conflicts[:count]) + self.separator
            )
            rendered = (
                header + self._escaped(text, conflicts[:count]) + self.closer + self.gap
            )
            try:
                parsed_turns = self.parse(rendered)
            except TemplateSyntaxError:
                continue
            if [(turn.role, turn.text) for turn in parsed_turns] == [(role, text)]:
                return rendered, parsed_turns[0]
        raise TemplateSyntaxError(f"No escaping makes a turn of {role!r} read back")

    def parse(self, formatted: str) -> list[Turn]:
        """Parse formatted text into turns in a single pass, without backtracking."""
        turns, pos = [], 0
        while pos < len(formatted):
            role_start = self._after(formatted, pos, self.opener)
            role_end = self._content_end(formatted, role_start, self._role_scanner)
            start = self._after(formatted, role_end, self.separator)
            end = self._content_end(formatted, start, self._text_scanner)
            pos = self._after(formatted, end, self.closer + self.gap)
            role = self.unescaped(formatted[role_start:role_end])
            text = self.unescaped(formatted[start:end])
            turns.append(Turn(role, text, start, end))
        return turns

    def unescaped(self, content: str) -> str:
        return (
            re.sub(f"(?s){re.escape(self.escape)}(.)", r"\1", content)
            if self.escape in content
            else content
        )

    def _escaped(self, content: str, conflicts: Sequence[str]) -> str:
        return (
            re.sub(
                f"(?={_regex_alternation(conflicts)})", lambda _: self.escape, content
            )
            if conflicts
            else content
        )

    @property
    def _role_controls(self) -> tuple[str, ...]:
        return self.escape, self.closer, self.opener, self.separator

    @cached_property
    def _role_scanner(self) -> re.Pattern:
        return self._scanner(self.closer, self.opener, self.separator)

    @cached_property
    def _text_scanner(self) -> re.Pattern:
        return self._scanner(self.closer, self.opener)

    def _scanner(self, *controls: str) -> re.Pattern:
        return re.compile(
            f"(?s){re.escape(self.escape)}.|(?P<control>{_regex_alternation(controls)})"
        )

    @staticmethod
    def _content_end(formatted: str, start: int, scanner: re.Pattern) -> int:
        return next(
            (
                match.start()
                for match in scanner.finditer(formatted, start)
                if match["control"]
            ),
            len(formatted),
        )

    @staticmethod
    def _after(formatted: str, pos: int, expected: str) -> int:
        if not formatted.startswith(expected, pos):
            raise TemplateSyntaxError(f"Expected {expected!r} at position {pos}")
        return pos + len(expected)


def _regex_alternation(strings: Sequence[str]) -> str:
    return "|".join(map(re.escape, strings))
