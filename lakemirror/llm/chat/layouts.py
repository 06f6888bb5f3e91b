"""Detect a chat record's layout from the fingerprint of its field paths, and extract its turns.

Paths use dots for nested fields and `[]` for list elements, as in `messages[].content[].text`.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

MAX_CACHED_FINGERPRINTS = 10_000


class Turn(NamedTuple):
    role: str
    text: str


@dataclass(frozen=True)
class FixedRoleStep:
    """Extracts one turn with a fixed role, joining the non-empty values at `paths` with blank lines.

    Yields no turn if all paths are missing.
    """

    role: str
    paths: tuple[str, ...]

    def turns(self, record: object) -> Iterator[Turn]:
        if values := _extract_texts(record, self.paths):
            yield Turn(self.role, "\n\n".join(filter(None, values)))


@dataclass(frozen=True)
class DynamicRoleStep:
    """Extracts one turn, reading its role from the `role` path and normalizing it with `aliases`.

    A missing role or text becomes an empty string.
    """

    role: str
    paths: tuple[str, ...]
    aliases: Mapping[str, str] = field(default_factory=dict)

    def turns(self, record: object) -> Iterator[Turn]:
        role = "".join(_extract_texts(record, (self.role,)))
        yield Turn(
            self.aliases.get(role.lower(), role),
            "".join(_extract_texts(record, self.paths)),
        )


@dataclass(frozen=True)
class ForEachStep:
    """Extracts turns by applying `steps` to each element at `path`."""

    path: str
    steps: tuple[FixedRoleStep | DynamicRoleStep, ...]

    def turns(self, record: object) -> Iterator[Turn]:
        for element in _values(record, self.path):
            for step in self.steps:
                yield from step.turns(element)


@dataclass(frozen=True)
class Layout:
    """The extraction steps for records that contain all `required` paths."""

    name: str
    required: tuple[str, ...]
    steps: tuple[FixedRoleStep | DynamicRoleStep | ForEachStep, ...]

    def turns(self, record: object) -> list[Turn]:
        return [turn for step in self.steps for turn in step.turns(record)]


# Maps role names used in public datasets to the three standard roles.
ROLE_ALIASES = {
    **dict.fromkeys(["user", "human", "prompter", "customer"], "user"),
    **dict.fromkeys(["assistant", "gpt", "bot", "model", "agent"], "assistant"),
    **dict.fromkeys(["system", "developer"], "system"),
}
_SYSTEM_STEP = FixedRoleStep("system", ("system", "system_prompt"))


def _build_message_list_layout(
    name: str, path: str, role_path: str, *text_paths: str
) -> Layout:
    return Layout(
        name,
        (f"{path}.{role_path}",),
        (
            _SYSTEM_STEP,
            ForEachStep(path, (DynamicRoleStep(role_path, text_paths, ROLE_ALIASES),)),
        ),
    )


def _build_prompt_response_layout(
    name: str, prompt_paths: tuple[str, ...], response_path: str
) -> Layout:
    turn_steps = FixedRoleStep("user", prompt_paths), FixedRoleStep(
        "assistant", (response_path,)
    )
    return Layout(
        name,
        (prompt_paths[0], response_path),
        (_SYSTEM_STEP, ForEachStep("history[]", turn_steps), *turn_steps),
    )


# Order matters: the first matching layout is used.
LAYOUTS = (
    _build_message_list_layout(
        "messages", "messages[]", "role", "content", "content[].text"
    ),
    _build_message_list_layout(
        "authored_messages", "messages[]", "author.role", "content.parts[]"
    ),
    _build_message_list_layout("conversations", "conversations[]", "from", "value"),
    _build_message_list_layout("contents", "contents[]", "role", "parts[].text"),
    _build_message_list_layout(
        "dialogue", "dialogue[]", "speaker", "text", "utterance"
    ),
    _build_message_list_layout(
        "message_list", "[]", "role", "content", "content[].text"
    ),
    _build_prompt_response_layout(
        "instruction_output", ("instruction", "input"), "output"
    ),
    _build_prompt_response_layout(
        "instruction_response", ("instruction", "context"), "response"
    ),
    _build_prompt_response_layout("prompt_completion", ("prompt",), "completion"),
    _build_prompt_response_layout("prompt_response", ("prompt",), "response"),
    _build_prompt_response_layout("preference", ("prompt",), "chosen"),
    _build_prompt_response_layout("question_answer", ("question", "context"), "answer"),
    _build_prompt_response_layout("question_response", ("question",), "response"),
    _build_prompt_response_layout("inputs_targets", ("inputs",), "targets"),
    Layout(
        "message",
        ("role", "content"),
        (DynamicRoleStep("role", ("content", "content[].text"), ROLE_ALIASES),),
    ),
    Layout("turn", ("role", "text"), (DynamicRoleStep("role", ("text",)),)),
)


def field_paths(value: object, prefix: str = "") -> set[str]:
    """Return the paths of all fields and lists in a parsed JSON value."""
    if isinstance(value, dict):
        children = [
            (f"{prefix}.{name}" if prefix else name, child)
            for name, child in value.items()
        ]
    elif isinstance(value, list):
        children = [(f"{prefix}[]", element) for element in value]
    else:
        return set()
    return {path for path, _ in children}.union(
        *(field_paths(child, path) for path, child in children)
    )


def fingerprint(paths: set[str]) -> str:
    """Hash field paths into a schema fingerprint that is independent of field order, values and list lengths."""
    return hashlib.blake2b(
        json.dumps(sorted(paths)).encode(), digest_size=16
    ).hexdigest()


class LayoutSelector:
    """Selects the layout for a record, caching the result by schema fingerprint."""

    def __init__(self, layouts: Sequence[Layout] = LAYOUTS):
        self._layouts = layouts
        self._by_fingerprint: dict[str, Layout | None] = {}

    def select(self, record: object) -> Layout | None:
        paths = field_paths(record)
        key = fingerprint(paths)
        if key not in self._by_fingerprint:
            if len(self._by_fingerprint) >= MAX_CACHED_FINGERPRINTS:
                self._by_fingerprint.clear()
            matching_layouts = (
                layout for layout in self._layouts if paths.issuperset(layout.required)
            )
            self._by_fingerprint[key] = next(matching_layouts, None)
        return self._by_fingerprint[key]


def _values(record: object, path: str) -> list:
    values = [record]
    for segment in path.split("."):
        if name := segment.removesuffix("[]"):
            values = [value.get(name) for value in values if isinstance(value, dict)]
        if name != segment:
            values = [
                element
                for value in values
                if isinstance(value, list)
                for element in value
            ]
    return [value for value in values if value is not None]


def _extract_texts(record: object, paths: tuple[str, ...]) -> list[str]:
    """Return the scalar values at `paths` as strings. Unpaired surrogates, which JSON allows, are replaced with `?`."""
    values = (
        value
        for path in paths
        for value in _values(record, path)
        if not isinstance(value, (dict, list))
    )
    texts = (value if isinstance(value, str) else json.dumps(value) for value in values)
    return [text.encode(errors="replace").decode() for text in texts]
