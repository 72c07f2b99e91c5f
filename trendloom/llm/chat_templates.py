"""A ChatML template with escaping, so that any turn content round-trips."""

import re
from collections.abc import Callable, Sequence

Turn = tuple[str, str]
# Any function that renders (role, text) turns as training text.
Template = Callable[[Sequence[Turn]], str]

START, END = "<|im_start|>", "<|im_end|>"

_TURN_PATTERN = re.compile(
    f"{re.escape(START)}([^\n]*)\n(.*?){re.escape(END)}\n", re.DOTALL
)
_ESCAPE_PATTERN = re.compile(r"\\(.)")


def escape(text: str) -> str:
    """Escape backslashes and `<|` so that the result contains no special tokens."""
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def unescape(text: str) -> str:
    """Reverse `escape` and the newline escaping applied to roles."""
    return _ESCAPE_PATTERN.sub(
        lambda match: "\n" if match[1] == "n" else match[1], text
    )


def render_chatml(turns: Sequence[Turn]) -> str:
    """Render each turn as start token, role, newline, text, end token and newline."""
    roles = (escape(role).replace("\n", "\\n") for role, _ in turns)
    return "".join(
        f"{START}{role}\n{escape(text)}{END}\n" for role, (_, text) in zip(roles, turns)
    )


def parse_chatml(formatted: str) -> list[Turn]:
    """Parse the output of `render_chatml` back into turns."""
    return [
        (unescape(role), unescape(text))
        for role, text in _TURN_PATTERN.findall(formatted)
    ]
