"""A reversible chat template and a visitor that renders typed content parts with it.

    [SYS]text[/SYS][INST]text[/INST][BOT]text</s>[ROLE]name[/ROLE]text[/TURN]

The last form is used for custom roles. To prevent control string injection, texts and role names
are escaped: backslashes are doubled, and one is inserted after the first character of each control
string.
"""

import math
import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, fields
from functools import singledispatchmethod
from itertools import groupby

ASSISTANT = "assistant"
MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    ASSISTANT: ("[BOT]", "</s>"),
}
PLACEHOLDERS = {kind: f"<|{kind}|>" for kind in ("image", "audio", "document")}

_OPEN_ROLE = "[ROLE]"
_CLOSE_ROLE = "[/ROLE]"
_CLOSE_TURN = "[/TURN]"
_ROLE_BY_OPENING_MARKER = {opening: role for role, (opening, _) in MARKERS.items()}
_CLOSING_MARKERS = (*(closing for _, closing in MARKERS.values()), _CLOSE_TURN)
_STRUCTURAL_MARKERS = (
    *_ROLE_BY_OPENING_MARKER,
    *_CLOSING_MARKERS,
    _OPEN_ROLE,
    _CLOSE_ROLE,
)
CONTROL_STRINGS = ("<s>", *_STRUCTURAL_MARKERS, *PLACEHOLDERS.values())

_ESCAPE_PATTERN = re.compile("|".join(map(re.escape, ("\\", *CONTROL_STRINGS))))
_UNESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)
_MARKER_PATTERN = re.compile(f"({'|'.join(map(re.escape, _STRUCTURAL_MARKERS))})")


@dataclass(frozen=True)
class Text:
    """Literal text."""

    text: str = ""


@dataclass(frozen=True)
class Image:
    """An image attachment with its size in pixels."""

    uri: str | None = None
    width: int = 0
    height: int = 0


@dataclass(frozen=True)
class Audio:
    """An audio attachment with its duration."""

    uri: str | None = None
    seconds: float = 0.0


@dataclass(frozen=True)
class Document:
    """A document attachment with its page count."""

    uri: str | None = None
    pages: int = 0


Part = Text | Image | Audio | Document
_PART_TYPES = {
    None: Text,
    "text": Text,
    "image": Image,
    "audio": Audio,
    "document": Document,
}


@dataclass(frozen=True)
class PlaceholderExpansion:
    """Settings for placeholder token counts. An unknown or invalid size counts as one unit."""

    patch_pixels: int = 28
    tokens_per_second: int = 25
    tokens_per_page: int = 768


class ChatRenderer:
    """Visitor that renders turns and their content parts, in order, as annotated text.

    Attributes:
        length: Number of code points written so far. Spans and offsets use the same unit.
        loss_spans: The (start, end) spans of assistant text, excluding markers and placeholders.
        attachments: One (kind, uri, offset, tokens) tuple per placeholder.
        tokens: Total of text tokens, one token per marker, and expanded placeholder tokens.
    """

    def __init__(
        self, count_tokens: Callable[[str], int], expansion: PlaceholderExpansion
    ) -> None:
        self._count_tokens = count_tokens
        self._expansion = expansion
        self._chunks: list[str] = []
        self.loss_spans: list[tuple[int, int]] = []
        self.attachments: list[tuple[str, str | None, int, int]] = []
        self.length = self.tokens = self.turns = 0

    @property
    def text(self) -> str:
        """The text rendered so far."""
        return "".join(self._chunks)

    def add_turn(self, role: str, parts: Iterable[Part]) -> None:
        """Render one turn between its role markers."""
        opening, closing = MARKERS.get(role, (_CLOSE_ROLE, _CLOSE_TURN))
        if role not in MARKERS:
            self._write(_OPEN_ROLE, 1)
            self.visit(Text(role), False)
        self._write(opening, 1)
        for is_text, group in groupby(parts, lambda part: isinstance(part, Text)):
            # Merge adjacent texts before escaping, since a control string could span several parts.
            for part in (
                [Text("".join(part.text for part in group))] if is_text else group
            ):
                self.visit(part, role == ASSISTANT)
        self._write(closing, 1)
        self.turns += 1

    @singledispatchmethod
    def visit(self, part: object, include_in_loss: bool) -> None:
        """Render one part, adding its text to the loss mask if ``include_in_loss`` is set."""
        raise TypeError(f"not a content part: {part!r}")

    @visit.register
    def _visit_text(self, part: Text, include_in_loss: bool) -> None:
        start, escaped = self.length, escape(part.text)
        self._write(escaped, self._count_tokens(escaped))
        if include_in_loss and escaped:
            self.loss_spans.append((start, self.length))

    @visit.register
    def _visit_image(self, part: Image, include_in_loss: bool) -> None:
        patch_counts = (
            _count_units(side / self._expansion.patch_pixels)
            for side in (part.width, part.height)
        )
        self._attach("image", part.uri, math.prod(patch_counts))

    @visit.register
    def _visit_audio(self, part: Audio, include_in_loss: bool) -> None:
        self._attach(
            "audio",
            part.uri,
            _count_units(part.seconds * self._expansion.tokens_per_second),
        )

    @visit.register
    def _visit_document(self, part: Document, include_in_loss: bool) -> None:
        self._attach(
            "document",
            part.uri,
            _count_units(part.pages) * self._expansion.tokens_per_page,
        )

    def _attach(self, kind: str, uri: str | None, num_tokens: int) -> None:
        self.attachments.append((kind, uri, self.length, num_tokens))
        self._write(PLACEHOLDERS[kind], num_tokens)

    def _write(self, text: str, num_tokens: int) -> None:
        self._chunks.append(text)
        self.length += len(text)
        self.tokens += num_tokens


def part_from(record: Mapping) -> Part:
    """Build a content part from a record. A missing ``type`` is text; an unknown one a document."""
    part_cls = _PART_TYPES.get(record.get("type"), Document)
    field_values = {field.name: record.get(field.name) for field in fields(part_cls)}
    return part_cls(
        **{name: value for name, value in field_values.items() if value is not None}
    )


def escape(text: str) -> str:
    """Escape all backslashes and control strings in the text."""
    return _ESCAPE_PATTERN.sub(lambda match: f"{match[0][0]}\\{match[0][1:]}", text)


def unescape(text: str) -> str:
    """Restore the original text from the output of ``escape``."""
    return _UNESCAPE_PATTERN.sub(r"\1", text)


def parse_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Yield the role and unescaped text of each turn, leaving placeholders in place."""
    tokens = _MARKER_PATTERN.split(formatted)
    role = ""
    for text, marker in zip(tokens[::2], tokens[1::2]):
        if marker in _ROLE_BY_OPENING_MARKER:
            role = _ROLE_BY_OPENING_MARKER[marker]
        elif marker == _CLOSE_ROLE:
            role = unescape(text)
        elif marker in _CLOSING_MARKERS:
            yield role, unescape(text)


def _count_units(amount: float) -> int:
    return math.ceil(amount) if 1 <= amount < 2**31 else 1
