"""Column expressions for formatting and parsing conversations with the chat template.

A conversation is ``<s>`` followed by ``[INST]role[/INST]text</s>`` for each turn. If a role or text contains one of
these four special tokens, a backslash is inserted after the token's first character; a token that already looks
escaped gets one more. This prevents content from ending its turn or injecting another, leaves all other text
unchanged, and keeps escaping reversible.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    struct,
    substring,
    transform,
    zip_with,
)

BEGIN = "<s>"
ROLE_START = "[INST]"
ROLE_END = "[/INST]"
TURN_END = "</s>"


def escape(text: Column) -> Column:
    return regexp_replace(text, r"(<(?=\\*+/?s>)|\[(?=\\*+/?INST\]))", r"$1\\")


def unescape(text: Column) -> Column:
    return regexp_replace(text, r"(<(?=\\++/?s>)|\[(?=\\++/?INST\]))\\", "$1")


def turn_header(role: Column) -> Column:
    return concat(lit(ROLE_START), escape(role), lit(ROLE_END))


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into an array of turns, each with ``role`` and ``text``."""
    turn_pattern = lit(
        f"(?s){re.escape(ROLE_START)}(.*?){re.escape(ROLE_END)}(.*?){re.escape(TURN_END)}"
    )
    return zip_with(
        regexp_extract_all(formatted, turn_pattern, 1),
        regexp_extract_all(formatted, turn_pattern, 2),
        lambda role, text: struct(
            unescape(role).alias("role"), unescape(text).alias("text")
        ),
    )


def extract_span_texts(formatted: Column, spans: Column) -> Column:
    """Extract the unescaped text of each span in a loss mask."""
    return transform(
        spans,
        lambda span: unescape(substring(formatted, span["start"] + 1, span["length"])),
    )
