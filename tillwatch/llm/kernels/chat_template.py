"""Chat template that wraps each turn in role markers and escapes its text to prevent marker injection.

    [SYS]Be brief.[/SYS][INST]Hello?[/INST][ANS]Hello.</s>[ROLE]tool[SAYS]42[/ROLE]

Escaping inserts a backslash after the first character of each marker in the text, including markers that are
already escaped. Unescaping removes one backslash, so every text round-trips. Text without markers is unchanged.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

SYSTEM = "system"
USER = "user"
ASSISTANT = "assistant"

_MARKERS = {
    SYSTEM: ("[SYS]", "[/SYS]"),
    USER: ("[INST]", "[/INST]"),
    ASSISTANT: ("[ANS]", "</s>"),
}
_ROLE_BY_MARKER = {opening: role for role, (opening, _) in _MARKERS.items()}

# Matches the first character of a marker or a <|...|> special token. {0} is the pattern for backslashes after it.
_CONTROL_PATTERN_TEMPLATE = (
    r"\[(?={0}/?(?:SYS|INST|ANS|ROLE|SAYS)\])|<(?={0}(?:/?s|\|\w+\|)>)"
)
_ESCAPE_PATTERN = re.compile(_CONTROL_PATTERN_TEMPLATE.format(r"\\*"))
_UNESCAPE_PATTERN = re.compile("(" + _CONTROL_PATTERN_TEMPLATE.format(r"\\+") + r")\\")
_TURN_PATTERN = re.compile(
    r"(\[(?:SYS|INST|ANS)\]|\[ROLE\](.*?)\[SAYS\])(.*?)(?:\[/(?:SYS|INST|ROLE)\]|</s>)",
    re.DOTALL,
)


class RenderedTurn(NamedTuple):
    """A chat turn formatted as model input."""

    opening: str
    body: str
    closing: str


def escape(text: str) -> str:
    """Escape all markers and special tokens in ``text``."""
    return _ESCAPE_PATTERN.sub(r"\g<0>\\", text)


def unescape(text: str) -> str:
    """Reverse ``escape`` and return the original text."""
    return _UNESCAPE_PATTERN.sub(r"\1", text)


def render(role: str, text: str) -> RenderedTurn:
    """Wrap the escaped text in its role's markers. Custom roles use the generic ``[ROLE]name[SAYS]`` form."""
    opening, closing = _MARKERS.get(role) or (f"[ROLE]{escape(role)}[SAYS]", "[/ROLE]")
    return RenderedTurn(opening, escape(text), closing)


def parse(rendered: str) -> Iterator[tuple[str, str]]:
    """Yield the role and unescaped text of each turn produced by ``render``."""
    for opening, custom_role, body in _TURN_PATTERN.findall(rendered):
        yield _ROLE_BY_MARKER.get(opening) or unescape(custom_role), unescape(body)
