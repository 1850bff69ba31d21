"""A chat template that renders turns of typed content parts as text and parses them back."""

import math
import re
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import cached_property
from typing import NamedTuple

ATTACHMENT_KINDS = ("image", "audio", "document")


@dataclass(frozen=True)
class ChatTemplate:
    """Markers that delimit each role's turns. Unlisted roles use ``other_role`` and the role name.

    Escaping doubles backslashes and inserts one after the first character of each control string.
    This is reversible and prevents text from injecting turn markers or attachment placeholders.
    """

    begin: str = "<s>"
    markers: Mapping[str, tuple[str, str]] = field(
        default_factory=lambda: {
            "system": ("[SYS]", "[/SYS]"),
            "user": ("[INST]", "[/INST]"),
            "assistant": ("[REPLY]", "</s>"),
        }
    )
    other_role: tuple[str, str, str] = ("[ROLE]", "[SAYS]", "[/ROLE]")

    def __post_init__(self):
        controls = self.controls
        reserved_chars = {"\\", *(control[:1] for control in controls)}
        for control in controls:
            is_ambiguous = sum(other.startswith(control) for other in controls) > 1
            if (
                is_ambiguous
                or len(control) < 2
                or control[0] == "\\"
                or reserved_chars & set(control[1:])
            ):
                raise ValueError(
                    f"The marker {control!r} could not be told from the others"
                )

    @property
    def controls(self) -> list[str]:
        """All reserved control strings: markers and attachment placeholder prefixes."""
        turn_markers = (marker for pair in self.markers.values() for marker in pair)
        placeholders = (f"<{kind}_" for kind in ATTACHMENT_KINDS)
        return [self.begin, *turn_markers, *self.other_role, *placeholders]

    @cached_property
    def _control(self) -> re.Pattern:
        return re.compile("|".join(map(re.escape, self.controls)))

    def escape(self, text: str) -> str:
        """Escape backslashes and control strings in the text."""
        escaped = text.replace("\\", "\\\\")
        return self._control.sub(
            lambda match: f"{match[0][0]}\\{match[0][1:]}", escaped
        )

    @staticmethod
    def unescape(text: str) -> str:
        """Undo ``escape``."""
        return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)

    def frame(self, role: str) -> tuple[str, str]:
        """Return the prefix and suffix for a turn with this role."""
        role_prefix, role_suffix, turn_suffix = self.other_role
        return self.markers.get(role) or (
            role_prefix + self.escape(role) + role_suffix,
            turn_suffix,
        )

    def read_turns(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Parse formatted text into (role, text) pairs, leaving attachments as placeholders."""
        role_by_marker = {
            start_marker: role for role, (start_marker, _) in self.markers.items()
        }
        pos = len(self.begin)
        while pos < len(formatted):
            start_marker = self._control.match(formatted, pos)
            role = role_by_marker.get(start_marker[0])
            if role is None:
                name_end = formatted.index(self.other_role[1], pos)
                role = self.unescape(formatted[start_marker.end() : name_end])
            prefix, suffix = self.frame(role)
            end = formatted.index(suffix, pos + len(prefix))
            yield role, self.unescape(formatted[pos + len(prefix) : end])
            pos = end + len(suffix)


class TokenCosts(NamedTuple):
    """The model's token cost for each kind of content part."""

    count_text: Callable[[str], int] = lambda text: len(text.split())
    image_tile_pixels: int = 448
    per_image_tile: int = 256
    per_audio_second: float = 25
    per_document_page: int = 512


class ConversationFlattener:
    """A visitor that concatenates turns and tracks loss spans, attachments and the token count."""

    def __init__(
        self, template: ChatTemplate, costs: TokenCosts, trained_roles: frozenset[str]
    ):
        self.template = template
        self.costs = costs
        self.trained_roles = trained_roles
        self.pieces = []
        self.loss_spans = []
        self.attachments = []
        self.length = self.turns = self.tokens = 0
        self._waiting_text, self._trained = [], False
        self._write(template.begin, 1)

    def visit_turn(self, role: str | None, parts: list[dict | None] | None) -> None:
        """Append a turn. Parts of an unknown kind contribute only their text."""
        prefix, suffix = self.template.frame(role or "")
        self._trained = role in self.trained_roles
        self._write(prefix, 1)
        for part in filter(None, parts or ()):
            kind = part["kind"] if part["kind"] in ATTACHMENT_KINDS else "text"
            getattr(self, f"visit_{kind}")(part)
        self._write_text()
        self._write(suffix, 1)
        self.turns += 1

    def visit_text(self, part: dict) -> None:
        """Buffer text so adjacent parts are escaped together, as a control string may span them."""
        self._waiting_text.append(part.get("text") or "")

    def visit_image(self, part: dict) -> None:
        """Append an image, with a token cost based on the number of tiles that cover it."""
        tiles_x, tiles_y = (
            math.ceil(
                _get_attachment_size(part, dimension) / self.costs.image_tile_pixels
            )
            for dimension in ("width", "height")
        )
        self._attach(part, tiles_x * tiles_y * self.costs.per_image_tile)

    def visit_audio(self, part: dict) -> None:
        """Append an audio clip, with a token cost based on its duration."""
        self._attach(
            part,
            math.ceil(
                _get_attachment_size(part, "seconds") * self.costs.per_audio_second
            ),
        )

    def visit_document(self, part: dict) -> None:
        """Append a document, with a token cost based on its page count."""
        self._attach(
            part, _get_attachment_size(part, "pages") * self.costs.per_document_page
        )

    def _attach(self, part: dict, n_tokens: int) -> None:
        self._write_text()
        number = len(self.attachments) + 1
        self.attachments.append(
            (number, part["kind"], part.get("uri"), self.length, n_tokens)
        )
        self._write(f"<{part['kind']}_{number}>", n_tokens)

    def _write_text(self) -> None:
        text = "".join(self._waiting_text)
        start = self.length
        self._waiting_text = []
        self._write(self.template.escape(text), self.costs.count_text(text))
        if text and self._trained:
            self.loss_spans.append((start, self.length))

    def _write(self, text: str, n_tokens: int) -> None:
        self.pieces.append(text)
        self.length += len(text)
        self.tokens += n_tokens


def _get_attachment_size(part: dict, field_name: str) -> float:
    """Return an attachment's size field, defaulting to 1 if it is missing or out of range."""
    value = part.get(field_name)
    return value if value is not None and 0 < value < 2**31 else 1
