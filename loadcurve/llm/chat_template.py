"""Chat template for rendering conversation turns as training text and parsing them back::

    ### user:
    What is the time?</turn>

Control strings in the role or text are escaped, so content cannot open or close a turn or be read
as a special token, and every turn round-trips exactly.
"""

from __future__ import annotations

import re

OPEN, CLOSE = "###", "</turn>"
FOOTER = f"{CLOSE}\n"

_TEXT_ESCAPES = {"\\": r"\\", OPEN: r"\O", CLOSE: r"\C", "<|": r"\S"}
_ROLE_ESCAPES = {**_TEXT_ESCAPES, "\n": r"\n"}
_UNESCAPES = {escape: original for original, escape in _ROLE_ESCAPES.items()}
_TURN_PATTERN = re.compile(rf"{OPEN} ([^\n]*):\n(.*?){FOOTER}", re.DOTALL)


def _escape(content: str, escapes: dict[str, str]) -> str:
    for original, escape in escapes.items():
        content = content.replace(original, escape)
    return content


def unescape(content: str) -> str:
    return re.sub(r"\\.", lambda match: _UNESCAPES[match[0]], content)


def header(role: str) -> str:
    return f"{OPEN} {_escape(role, _ROLE_ESCAPES)}:\n"


def render(role: str, text: str) -> str:
    return f"{header(role)}{_escape(text, _TEXT_ESCAPES)}{FOOTER}"


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Parse turns produced by `render` into ``(role, text)`` pairs."""
    return [
        (unescape(role), unescape(text))
        for role, text in _TURN_PATTERN.findall(formatted)
    ]
