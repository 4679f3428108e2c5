"""Render typed content parts with a chat template, and parse the result back losslessly.

Each turn is rendered as `<turn>ROLE<content>CONTENT</turn>` on its own line, with an `<image>`, `<audio>` or
`<document>` placeholder for each attachment. Anything resembling a control token in a role or text is escaped
with a backslash after its `<`. This prevents control token injection and leaves all other text unchanged.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field, fields
from typing import NamedTuple

_TAG_NAMES = "/?turn|content|image|audio|document"
CONTROL_TOKEN_PATTERN = re.compile(f"<(?:{_TAG_NAMES})>")
_ESCAPE_PATTERN = re.compile(rf"<(?=\\*(?:{_TAG_NAMES})>)")
_UNESCAPE_PATTERN = re.compile(rf"<\\(?=\\*(?:{_TAG_NAMES})>)")
_TURN_PATTERN = re.compile("<turn>(.*?)<content>(.*?)</turn>\n", re.DOTALL)


@dataclass(frozen=True)
class ChatFormat:
    """Settings for which roles contribute to the loss and how many tokens each attachment placeholder expands to.

    A size that is missing or not a positive number defaults to one patch, second or page.
    """

    trained_roles: tuple[str, ...] = ("assistant",)
    image_patch_pixels: int = 28
    audio_tokens_per_second: int = 25
    document_tokens_per_page: int = 512


@dataclass(frozen=True)
class Text:
    text: str | None

    def accept(self, visitor: Transcript) -> None:
        visitor.visit_text(self)


@dataclass(frozen=True)
class Image:
    uri: str | None
    width: int | None
    height: int | None

    def accept(self, visitor: Transcript) -> None:
        visitor.visit_image(self)


@dataclass(frozen=True)
class Audio:
    uri: str | None
    seconds: float | None

    def accept(self, visitor: Transcript) -> None:
        visitor.visit_audio(self)


@dataclass(frozen=True)
class Document:
    uri: str | None
    pages: int | None

    def accept(self, visitor: Transcript) -> None:
        visitor.visit_document(self)


Part = Text | Image | Audio | Document
_PART_TYPES = {"text": Text, "image": Image, "audio": Audio, "document": Document}


class Attachment(NamedTuple):
    """Metadata for the attachment whose placeholder begins at code point offset `start`."""

    kind: str
    uri: str | None
    start: int
    n_tokens: int


@dataclass
class Transcript:
    """Visitor that renders turn parts in order into a single text, tracking loss spans and attachments."""

    chat_format: ChatFormat
    n_turns: int = 0
    n_chars: int = 0
    loss_spans: list[tuple[int, int]] = field(default_factory=list)
    attachments: list[Attachment] = field(default_factory=list)
    _written: list[str] = field(default_factory=list)
    _pending_text: list[str] = field(default_factory=list)
    _is_trained: bool = False

    @property
    def text(self) -> str:
        return "".join(self._written)

    def add_turn(self, role: str, parts: Iterable[Part]) -> None:
        self._write(f"<turn>{escape(role)}<content>")
        self._is_trained = role in self.chat_format.trained_roles
        for part in parts:
            part.accept(self)
        self._flush_text()
        self._write("</turn>\n")
        self.n_turns += 1

    def visit_text(self, part: Text) -> None:
        # Buffer adjacent text parts and escape them together, since a control token could span several parts.
        self._pending_text.append(part.text or "")

    def visit_image(self, part: Image) -> None:
        patches = (
            math.ceil(_size_or_default(side) / self.chat_format.image_patch_pixels)
            for side in (part.width, part.height)
        )
        self._attach("image", part.uri, math.prod(patches))

    def visit_audio(self, part: Audio) -> None:
        self._attach(
            "audio",
            part.uri,
            math.ceil(
                _size_or_default(part.seconds)
                * self.chat_format.audio_tokens_per_second
            ),
        )

    def visit_document(self, part: Document) -> None:
        self._attach(
            "document",
            part.uri,
            _size_or_default(part.pages) * self.chat_format.document_tokens_per_page,
        )

    def _attach(self, kind: str, uri: str | None, n_tokens: int) -> None:
        self._flush_text()
        self.attachments.append(Attachment(kind, uri, self.n_chars, n_tokens))
        self._write(f"<{kind}>")

    def _flush_text(self) -> None:
        start = self.n_chars
        self._write(escape("".join(self._pending_text)))
        self._pending_text.clear()
        if self._is_trained and self.n_chars > start:
            self.loss_spans.append((start, self.n_chars))

    def _write(self, text: str) -> None:
        self._written.append(text)
        self.n_chars += len(text)


def typed_part(values: Mapping[str, object]) -> Part:
    """Convert a struct to a typed part. An unknown or null `kind` defaults to text, and missing fields to null."""
    part_type = _PART_TYPES.get(values.get("kind"), Text)
    return part_type(*(values.get(part_field.name) for part_field in fields(part_type)))


def escape(text: str) -> str:
    return _ESCAPE_PATTERN.sub(r"<\\", text)


def unescape(text: str) -> str:
    return _UNESCAPE_PATTERN.sub("<", text)


def parse_turns(text: str) -> Iterator[tuple[str, str]]:
    """Parse formatted text into a (role, content) pair per turn. Attachment placeholders are left in place."""
    return (
        (unescape(role), unescape(content))
        for role, content in _TURN_PATTERN.findall(text)
    )


def _size_or_default(value: float | None) -> float:
    return value if value is not None and 0 < value < 2**31 else 1
