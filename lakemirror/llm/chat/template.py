r"""The chat template, which renders each turn as `### Role: text</turn>` followed by a newline.

Within turn text, a backslash escapes every backslash, the third and subsequent `#` in a run, and the slash in
`</turn>`. This prevents text from being mistaken for a delimiter and is reversible. Roles other than system, user
and assistant are percent-encoded and written as `@name`.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from urllib.parse import quote, unquote

from lakemirror.llm.chat.layouts import Turn

TURN_START, ROLE_END, TURN_END = "### ", ": ", "</turn>\n"
TRAINED_ROLE = "assistant"

_HEADINGS = {"system": "System", "user": "User", "assistant": "Assistant"}
_ROLES_BY_HEADING = {heading: role for role, heading in _HEADINGS.items()}
_CONTROL = re.compile(r"\\|#(?<=###)|/(?<=</)(?=turn>)")
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)


def escape(text: str) -> str:
    return _CONTROL.sub(r"\\\g<0>", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def render(turns: Iterable[Turn]) -> tuple[str, list[tuple[int, int]]]:
    """Return the formatted text and its loss mask: the start and end offsets of each assistant text, in code points."""
    rendered_turns, mask, offset = [], [], 0
    for role, text in turns:
        heading = (
            TURN_START + (_HEADINGS.get(role) or f"@{quote(role, safe='')}") + ROLE_END
        )
        body = escape(text)
        if role == TRAINED_ROLE:
            mask.append((offset + len(heading), offset + len(heading) + len(body)))
        rendered_turns.append(heading + body + TURN_END)
        offset += len(rendered_turns[-1])
    return "".join(rendered_turns), mask


def parse(formatted: str) -> list[Turn]:
    """Parse formatted text back into turns. This is the inverse of `render`."""
    *rendered_turns, trailing_text = formatted.split(TURN_END)
    if trailing_text or not all(
        turn.startswith(TURN_START) and ROLE_END in turn for turn in rendered_turns
    ):
        raise ValueError("the text does not follow the chat template")
    parts = (
        turn.removeprefix(TURN_START).split(ROLE_END, 1) for turn in rendered_turns
    )
    return [
        Turn(_ROLES_BY_HEADING.get(heading) or unquote(heading[1:]), unescape(body))
        for heading, body in parts
    ]
