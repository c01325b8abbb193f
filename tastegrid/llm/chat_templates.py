"""Chat templates that render turns as text, with escaping of their control tokens."""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

# Control tokens of the bracket template: the beginning-of-sequence token, the delimiters of each
# standard role, and the tokens that format any other role as [ROLE]name[SAYS]text[/ROLE].
BOS_TOKEN = "<s>"
ROLE_DELIMITERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}
ROLE = "[ROLE]"
SAYS = "[SAYS]"
END_ROLE = "[/ROLE]"

_CONTROL_TOKENS = (
    BOS_TOKEN,
    *(token for delimiters in ROLE_DELIMITERS.values() for token in delimiters),
    ROLE,
    SAYS,
    END_ROLE,
)
_CONTROL_TOKEN_PATTERN = re.compile(f"({'|'.join(map(re.escape, _CONTROL_TOKENS))})")
_ROLE_BY_DELIMITERS = {delimiters: role for role, delimiters in ROLE_DELIMITERS.items()}


class Turn(NamedTuple):
    """A single message in a conversation."""

    role: str
    text: str


@dataclass(frozen=True)
class ChatTemplate:
    """A black-box ``render`` function for turns, with its control tokens in ``controls``.

    ``parse`` is the optional inverse of ``render``. Both operate on escaped text only.
    """

    render: Callable[[Sequence[Turn]], str]
    controls: tuple[str, ...] = ()
    parse: Callable[[str], list[Turn]] | None = None

    def __post_init__(self):
        if any(len(token) < 2 or "\\" in token for token in self.controls):
            raise ValueError(
                "A control string needs two characters or more, and no backslash."
            )

    def escape(self, text: str) -> str:
        r"""Insert a backslash after the first character of each control token, as in ``<\/s>``.

        Tokens that are already escaped get an additional backslash. Other text is unchanged.
        """
        return self._openings.sub(r"\1\\", text)

    def unescape(self, text: str) -> str:
        """Remove the backslashes inserted by ``escape``."""
        return re.sub(rf"{self._openings.pattern}\\", r"\1", text)

    @cached_property
    def _openings(self) -> re.Pattern:
        """Regex matching the first character of a control token, ignoring embedded backslashes."""
        patterns = []
        for first, *rest in self.controls:
            rest_pattern = "".join(rf"\\*{re.escape(char)}" for char in rest)
            patterns.append(f"{re.escape(first)}(?={rest_pattern})")
        return re.compile(f"({'|'.join(patterns) or '(?!)'})")


def render_brackets(turns: Sequence[Turn]) -> str:
    """Render turns in bracket format, e.g. ``<s>[INST]question[/INST][REPLY]answer</s>``."""
    parts = [BOS_TOKEN]
    for role, text in turns:
        open_token, close_token = ROLE_DELIMITERS.get(role) or (
            f"{ROLE}{role}{SAYS}",
            END_ROLE,
        )
        parts += open_token, text, close_token
    return "".join(parts)


def parse_brackets(formatted: str) -> list[Turn]:
    """Parse the output of ``render_brackets``, or any substring made up of complete turns."""
    tokens = iter(_CONTROL_TOKEN_PATTERN.split(formatted.removeprefix(BOS_TOKEN)))
    turns = []
    for text_between_turns in tokens:
        if text_between_turns:
            raise ValueError("There is text outside of the turns.")
        open_token, custom_role = next(tokens, None), None
        if open_token is None:
            break
        if open_token == ROLE:
            custom_role = next(tokens)
            open_token = next(tokens, None)
        text = next(tokens, "")
        delimiters = (open_token, next(tokens, None))
        role = (
            custom_role
            if delimiters == (SAYS, END_ROLE)
            else _ROLE_BY_DELIMITERS.get(delimiters)
        )
        if role is None:
            raise ValueError(f"The markers {delimiters} do not frame a turn.")
        turns.append(Turn(role, text))
    return turns


BRACKET_TEMPLATE = ChatTemplate(render_brackets, _CONTROL_TOKENS, parse_brackets)
