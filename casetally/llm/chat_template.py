"""A chat template that escapes control markers to prevent marker injection and can be parsed back losslessly."""

import re
from collections.abc import Iterator

BOS_TOKEN = "<s>"
# Opening and closing markers for each standard role. Any other role name is written between ROLE and TEXT.
MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}
ROLE = "[ROLE]"
TEXT = "[TEXT]"
END_OF_TEXT = "[/TEXT]"

CONTROL_STRINGS = (
    BOS_TOKEN,
    *(marker for pair in MARKERS.values() for marker in pair),
    ROLE,
    TEXT,
    END_OF_TEXT,
)

_ROLE_BY_MARKER = {opening: role for role, (opening, _) in MARKERS.items()}
_MARKER_PATTERN = re.compile(f"({'|'.join(map(re.escape, CONTROL_STRINGS))})")
_MARKER_SUFFIX_LOOKAHEAD = (
    rf"(?=\\*(?:{'|'.join(re.escape(marker[1:]) for marker in CONTROL_STRINGS)}))"
)
_UNESCAPED = re.compile(rf"([<\[]){_MARKER_SUFFIX_LOOKAHEAD}")
_ESCAPED = re.compile(rf"([<\[])\\{_MARKER_SUFFIX_LOOKAHEAD}")


def escape(text: str) -> str:
    """Insert a backslash after the opening bracket of each control string, including already escaped ones."""
    return _UNESCAPED.sub(r"\1\\", text)


def unescape(text: str) -> str:
    """Reverse :func:`escape`."""
    return _ESCAPED.sub(r"\1", text)


def format_turn_parts(role: str, text: str) -> tuple[str, str, str]:
    """Return a turn's opening marker, escaped text and closing marker."""
    opening, closing = MARKERS.get(role) or (ROLE + escape(role) + TEXT, END_OF_TEXT)
    return opening, escape(text), closing


def split_markers(formatted: str) -> list[str]:
    """Split into alternating plain text and markers, starting and ending with text, which may be empty."""
    return _MARKER_PATTERN.split(formatted)


def parse_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Yield the role and unescaped text of each turn."""
    parts, custom_role = split_markers(formatted), ""
    for marker, text in zip(parts[1::2], parts[2::2]):
        if marker == ROLE:
            custom_role = unescape(text)
        elif marker == TEXT or marker in _ROLE_BY_MARKER:
            yield _ROLE_BY_MARKER.get(marker, custom_role), unescape(text)
