"""Render and parse conversation turns using the chat template.

Control strings in the text are escaped by inserting a backslash after their first character, even
if backslashes are already present there. This prevents the text from opening or closing a turn, and
removing one backslash restores the original exactly.
"""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

SYSTEM = "system"
USER = "user"
ASSISTANT = "assistant"

# Start and end markers by role. Any other role has its name embedded in the start marker.
MARKERS = {
    SYSTEM: ("[SYS]", "[/SYS]"),
    USER: ("[INST]", "[/INST]"),
    ASSISTANT: ("<s>", "</s>"),
}
ROLE_START = "[ROLE]"
ROLE_END = "[/ROLE]"
OTHER_END = "[/TURN]"
END_OF_TEXT = "<|endoftext|>"
TURN_SEPARATOR = "\n"

OPENERS, CLOSERS = zip(*MARKERS.values())
CONTROL_STRINGS = (*OPENERS, *CLOSERS, ROLE_START, ROLE_END, OTHER_END, END_OF_TEXT)


def escape(text: Column) -> Column:
    """Escape all control strings in the text."""
    return regexp_replace(text, rf"([<\[]){_control_suffix_lookahead()}", r"$1\\")


def unescape(text: Column) -> Column:
    """Restore text escaped by :func:`escape`."""
    return regexp_replace(text, rf"([<\[])\\{_control_suffix_lookahead()}", "$1")


def render_turn(role: Column, text: Column) -> Column:
    """Render one turn with its role markers. ``role`` and ``text`` must be non-null."""
    start_marker = concat(lit(ROLE_START), escape(role), lit(ROLE_END))
    end_marker = lit(OTHER_END)
    for name, (start, end) in MARKERS.items():
        start_marker = when(role == name, start).otherwise(start_marker)
        end_marker = when(role == name, end).otherwise(end_marker)
    return concat(start_marker, escape(text), end_marker, lit(TURN_SEPARATOR))


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text into an array of turns, each with its ``role`` and original ``text``."""
    start_pattern = (
        f"{_regex_alternation(OPENERS)}|{re.escape(ROLE_START)}.*?{re.escape(ROLE_END)}"
    )
    pattern = lit(
        f"(?s)({start_pattern})(.*?)(?:{_regex_alternation([*CLOSERS, OTHER_END])}){TURN_SEPARATOR}"
    )

    def parse_turn(start_marker: Column, text: Column) -> Column:
        name_length = length(start_marker) - len(ROLE_START + ROLE_END)
        role = unescape(substring(start_marker, len(ROLE_START) + 1, name_length))
        for name, (start, _) in MARKERS.items():
            role = when(start_marker == start, name).otherwise(role)
        return struct(role.alias("role"), unescape(text).alias("text"))

    return zip_with(
        *(regexp_extract_all(formatted, pattern, group) for group in (1, 2)), parse_turn
    )


def extract_masked_text(formatted: Column, spans: Column) -> Column:
    """Extract and unescape the text in each loss span, then concatenate it with no separator."""

    def extract_span(span: Column) -> Column:
        return unescape(
            substring(formatted, span["start"] + 1, span["end"] - span["start"])
        )

    return array_join(transform(spans, extract_span), "")


def _regex_alternation(strings: Iterable[str]) -> str:
    return "|".join(map(re.escape, strings))


def _control_suffix_lookahead() -> str:
    return (
        rf"(?=\\*+(?:{_regex_alternation(control[1:] for control in CONTROL_STRINGS)}))"
    )
