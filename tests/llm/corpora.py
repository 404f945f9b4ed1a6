"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import re
import string
from collections.abc import Mapping, Sequence
from random import Random

from pyspark.sql import DataFrame
from pyspark.sql.functions import create_map, lit

from wattloom.runtime import create_small_dataframe

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that the operators use for their own output and temporary columns.
CONFLICTING_COLUMNS = (
    "size",
    "shard",
    "slot",
    "score",
    "kept",
    "key",
    "count",
    "group",
    "length",
    "start",
    "words",
    "hash",
    "row",
    "site",
    "n_lines",
    "n_words",
    "component_id",
    "item_id",
    "_part",
    "_key",
    "_site",
    "_lines",
    "_lane",
    "a.b",
)

_SHORT_WORDS = [
    "the",
    "of",
    "and",
    "to",
    "in",
    "a",
    "is",
    "it",
    "for",
    "on",
    "as",
    "was",
]
_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprst" for vowel in "aeiouü"]
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_prose(seed: int, n_words: int) -> str:
    rng, words = Random(seed), []
    for position in range(n_words):
        synthetic_word = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        word = rng.choice(_SHORT_WORDS) if rng.random() < 0.33 else synthetic_word
        words.append(
            word.capitalize()
            if position % 11 == 0
            else word + "." * (position % 11 == 10)
        )
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "two words \x00 and\x1fmore",
    "É é 𝒳 😀 中文，没有空格。" * 30,
    "a\n\na\n \n \na\r\na",
    "x" * 50_000,
    "echo " * 400,
    generate_prose(-1, 30_000),
]


def split_words(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER if lower else {})
    )


def sliding_windows(words: Sequence[str], width: int) -> list[tuple[str, ...]]:
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]


def with_edge_case_texts(texts: Sequence[str]) -> dict[int, str | None]:
    """Key the texts by ID from 0 and add the edge-case texts under negative and int64 boundary IDs."""
    edge_case_ids = [-(1 << 63), (1 << 63) - 1, *range(-len(EDGE_CASE_TEXTS), -2)]
    return dict(enumerate(texts)) | dict(
        zip(edge_case_ids, EDGE_CASE_TEXTS, strict=True)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: create_map(lit(1), lit(2))
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        }
    )


def make_dirty_documents(
    spark,
    texts: Mapping[int, str | None],
    metadata_by_id: Mapping[int, tuple] | None = None,
) -> DataFrame:
    """Build a documents DataFrame with extra rows that must not affect results.

    The extra rows are an exact duplicate, a duplicate ID with empty text, and a row with a null ID.
    """
    rows = [
        (doc_id, text, *(metadata_by_id or {}).get(doc_id, (None, None)), None)
        for doc_id, text in texts.items()
    ]
    rows += (
        [
            rows[0],
            (rows[1][0], "", None, None, None),
            (None, rows[2][1], "en", "web", 1),
        ]
        if rows
        else []
    )
    return with_conflicting_columns(
        create_small_dataframe(spark, rows, SCHEMA).coalesce(3)
    )
