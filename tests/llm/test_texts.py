"""Test the array kernels against pure Python reference implementations."""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import sliding_windows, split_words
from wattloom.llm.quality_rules import COUNT_COLUMNS
from wattloom.llm.signals import TextSignals
from wattloom.llm.texts import hash_lowercase_words, map_texts, hash_shingles

TEXT_FRAGMENTS = [
    "a",
    "A",
    "a a a ",
    "é",
    "É",
    "😀",
    "\x00",
    "longer-than-eight",
    "#",
    " ",
    "\n",
    "\r",
    "\x0b",
    "\x1c",
    "\xa0",
]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join),
    min_size=1,
    max_size=6,
)


def plain_counts(text: str | None) -> dict[str, int]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngram_counts = Counter(ngrams := sliding_windows(words, 5))
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                start + i
                for start, ngram in enumerate(ngrams)
                if ngram_counts[ngram] > 1
                for i in range(5)
            }
        ),
        "n_capitals": sum("A" <= char <= "Z" for char in text or ""),
    }


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(TEXTS)
def test_counts_match_python_reference(texts):
    signals = TextSignals(pa.array(["skipped", *texts], pa.string())[1:])
    expected = list(map(plain_counts, texts))
    for name in COUNT_COLUMNS:
        assert getattr(signals, name)().tolist() == [
            counts[name] for counts in expected
        ]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(TEXTS, st.integers(1, 5))
def test_shingle_hashes_match_iff_words_match(texts, shingle_size):
    hashes, pairs = (
        hash_shingles(
            hash_lowercase_words(pa.array(["skipped", *texts], pa.string())[1:]),
            shingle_size,
        ),
        set(),
    )
    for index, words in enumerate(split_words(text, lower=True) for text in texts):
        shingles = (
            sliding_windows(words, min(shingle_size, len(words))) if words else []
        )
        pairs |= set(zip(shingles, hashes.of(index).tolist(), strict=True))
    assert (
        len(pairs)
        == len({shingle for shingle, _ in pairs})
        == len({hash_value for _, hash_value in pairs})
    )


def test_map_texts_bounds_memory_per_batch(spark):
    def measure_batches(batches):
        for batch in batches:
            yield {
                "n_rows": [len(batch)],
                "held_bytes": [batch.get_total_buffer_size()],
            }

    docs = (
        spark.newSession()
        .range(2000, numPartitions=1)
        .selectExpr("repeat('word ', 2000) AS text")
    )
    batch_stats = map_texts(
        docs, measure_batches, "n_rows long, held_bytes long"
    ).collect()
    assert sum(row.n_rows for row in batch_stats) == 2000
    assert max(row.held_bytes for row in batch_stats) < 3 << 20
