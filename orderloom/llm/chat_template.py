"""Chat template grammar, with a renderer and a deterministic parser."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

# Opening and closing turn markers for each role.
INSTRUCT_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[OUT]", "</s>"),
}


class Turn(NamedTuple):
    """The role and text of one message in a conversation."""

    role: str
    text: str


class ChatTemplate:
    """Renders turns as a single string that can be parsed back losslessly::

        conversation = bos_token turn*
        turn         = opener " " text " " closer
                     | other[0] " " role " " other[1] " " text " " other[2]

    The second form is the fallback for roles without markers. A control token inside a message is
    escaped with a backslash after its first character, so tokenizers cannot mistake it for a real
    marker. If that position already has backslashes, one more is added.
    """

    def __init__(
        self,
        markers: Mapping[str, tuple[str, str]] = INSTRUCT_MARKERS,
        bos_token: str = "<s>",
        other: tuple[str, str, str] = ("[ROLE]", "[SAYS]", "[/ROLE]"),
    ):
        self._markers = dict(markers)
        self._begin = bos_token
        self._other = other
        self._role_of = {opener: role for role, (opener, _) in markers.items()}
        control_tokens = sorted(
            {
                bos_token,
                *other,
                *(marker for pair in markers.values() for marker in pair),
            }
        )
        if len({*self._role_of, other[0]}) <= len(
            markers
        ) or not _are_markers_unambiguous(control_tokens):
            raise ValueError(
                "Roles need distinct openers, and control strings must not overlap"
            )
        self._control = re.compile("|".join(map(re.escape, control_tokens)))
        token_parts = [
            (re.escape(token[0]), re.escape(token[1:])) for token in control_tokens
        ]
        self._to_escape = re.compile(
            "|".join(rf"{head}(?=\\*{tail})" for head, tail in token_parts)
        )
        self._escaped = re.compile(
            "|".join(rf"{head}\\(?=\\*{tail})" for head, tail in token_parts)
        )

    def escape(self, text: str) -> str:
        """Escape all control tokens in ``text``."""
        return self._to_escape.sub(lambda match: match[0] + "\\", text)

    def unescape(self, text: str) -> str:
        """Reverse the escaping applied by ``escape``."""
        return self._escaped.sub(lambda match: match[0][0], text)

    def render(self, turns: Sequence[Turn]) -> str:
        """Render the turns with their role markers, without escaping."""
        parts = [self._begin]
        for role, text in turns:
            fallback_markers = (
                f"{self._other[0]} {role} {self._other[1]}",
                self._other[2],
            )
            opener, closer = self._markers.get(role, fallback_markers)
            parts.append(f"{opener} {text} {closer}")
        return "".join(parts)

    def parse(self, rendered: str) -> Iterator[tuple[Turn, int, int]]:
        """Yield each turn with its text's start and end. Raise ValueError on a syntax error."""
        if not rendered.startswith(self._begin):
            raise ValueError(f"Expected {self._begin} at 0")
        pos = len(self._begin)
        while pos < len(rendered):
            opener = self._control.match(rendered, pos)
            if opener and opener[0] == self._other[0]:
                start, end, pos = self._field(rendered, opener.end(), self._other[1])
                role = self.unescape(rendered[start:end])
                closer = self._other[2]
            elif opener and opener[0] in self._role_of:
                role, pos = self._role_of[opener[0]], opener.end()
                closer = self._markers[role][1]
            else:
                raise ValueError(f"Expected a turn at {pos}")
            start, end, pos = self._field(rendered, pos, closer)
            yield Turn(role, self.unescape(rendered[start:end])), start, end

    def render_checked(
        self, turns: Sequence[Turn]
    ) -> tuple[str, list[tuple[int, int]], int]:
        """Render and reparse, escaping the first mismatched turn each time until all round-trip.

        Returns the rendered text, the span of each turn's text, and the number of escaped turns.
        """
        output_turns, escaped_indices = list(turns), set()
        while True:
            rendered = self.render(output_turns)
            spans = self._recovered_spans(rendered, turns)
            mismatch_index = len(spans)
            if mismatch_index == len(turns):
                return rendered, spans, len(escaped_indices)
            if mismatch_index in escaped_indices:
                raise ValueError(
                    f"This template cannot represent turn {mismatch_index}"
                )
            escaped_indices.add(mismatch_index)
            output_turns[mismatch_index] = Turn(
                *map(self.escape, turns[mismatch_index])
            )

    def _recovered_spans(
        self, rendered: str, turns: Sequence[Turn]
    ) -> list[tuple[int, int]]:
        """Return the text spans of the turns before the first mismatch or parse error."""
        spans = []
        try:
            for expected, (parsed, start, end) in zip(turns, self.parse(rendered)):
                if parsed != expected:
                    break
                spans.append((start, end))
        except ValueError:
            return spans
        return spans

    def _field(self, rendered: str, pos: int, closer: str) -> tuple[int, int, int]:
        """Parse a space-padded field; return its start, its end and the offset after ``closer``."""
        match = self._control.search(rendered, pos)
        end = match.start() - 1 if match and match[0] == closer else pos
        if end <= pos or rendered[pos] != " " or rendered[end] != " ":
            raise ValueError(f"Expected a text and {closer} at {pos}")
        return pos + 1, end, match.end()


def _are_markers_unambiguous(control_tokens: Sequence[str]) -> bool:
    first_chars = {token[:1] for token in control_tokens}
    return all(
        len(token) > 1
        and not set(token) & {" ", "\\"}
        and not first_chars & set(token[1:])
        and sum(other.startswith(token) for other in control_tokens) == 1
        for token in control_tokens
    )
