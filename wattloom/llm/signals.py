"""Language-agnostic text statistics that distinguish prose from low-quality text."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from wattloom.llm.texts import (
    GOLDEN_RATIO_64,
    RaggedArray,
    hash_ngrams,
    positions_within_runs,
    span_hashes,
    encode_utf8,
    word_spans,
)

SYMBOLS = b"#*$%&|<>"
SENTENCE_ENDS = b".?"
REPEAT_WINDOW = 5
SHORT_WORD_BYTES = 3


def _byte_mask(data: np.ndarray, characters: bytes) -> np.ndarray:
    return np.logical_or.reduce([data == character for character in characters])


class TextSignals:
    """Quality signals for a batch of texts. Each count has one entry per text. Null texts are treated as empty."""

    def __init__(self, texts: pa.Array):
        self.text = encode_utf8(texts)
        self.starts, self.ends = word_spans(self.text)
        hashes = span_hashes(self.text.values, self.starts, self.ends)
        self.words = RaggedArray(hashes, np.searchsorted(self.starts, self.text.bounds))

    def n_words(self) -> np.ndarray:
        return self.words.sizes

    def word_chars(self) -> np.ndarray:
        """Count the code points in words, as total bytes minus UTF-8 continuation bytes."""
        return self.words.total(self.ends - self.starts) - self.text.count_where(
            self.text.values & 0xC0 == 0x80
        )

    def n_symbols(self) -> np.ndarray:
        return self.text.count_where(_byte_mask(self.text.values, SYMBOLS))

    def n_capitals(self) -> np.ndarray:
        return self.text.count_where(
            (self.text.values >= ord("A")) & (self.text.values <= ord("Z"))
        )

    def n_short_words(self) -> np.ndarray:
        """Count words of at most ``SHORT_WORD_BYTES`` bytes, typical of articles and prepositions in most languages."""
        return self.words.count_where(self.ends - self.starts <= SHORT_WORD_BYTES)

    def n_sentences(self) -> np.ndarray:
        return self.words.count_where(
            _byte_mask(self.text.values[self.ends - 1], SENTENCE_ENDS)
        )

    def n_plain_words(self) -> np.ndarray:
        """Count words that end in a lowercase letter or a non-ASCII character."""
        last_bytes = self.text.values[self.ends - 1]
        return self.words.count_where(
            (last_bytes >= ord("a")) & (last_bytes <= ord("z")) | (last_bytes >= 0x80)
        )

    def n_dup_lines(self) -> np.ndarray:
        """Count non-blank lines that duplicate an earlier line in the same text."""
        ends = np.flatnonzero(self.text.values == ord("\n"))
        starts = np.concatenate([[0], ends[:-1] + 1])
        lines = RaggedArray(
            span_hashes(self.text.values, starts, ends),
            np.searchsorted(starts, self.text.bounds),
        )
        nonblank_lines = lines.where(
            np.searchsorted(self.starts, ends) > np.searchsorted(self.starts, starts)
        )
        return nonblank_lines.sizes - nonblank_lines.distinct().sizes

    def is_echo(self) -> np.ndarray:
        """Return a mask of words that repeat either of the two preceding words."""
        prev_words = self.words.previous(self.words.values, 0)
        return (self.words.values == prev_words) | (
            self.words.values == self.words.previous(prev_words, 0)
        )

    def n_echoes(self) -> np.ndarray:
        return self.words.count_where(self.is_echo())

    def is_repeated(self) -> np.ndarray:
        """Return a mask of words covered by a 5-gram that occurs more than once in the same text."""
        ngram_ends = np.flatnonzero(
            positions_within_runs(self.words.sizes) >= REPEAT_WINDOW - 1
        )
        ngram_hashes = (
            hash_ngrams(self.words, REPEAT_WINDOW)[-1]
            + self.words.owners.view(np.uint64) * GOLDEN_RATIO_64
        )[ngram_ends]
        order = np.argsort(ngram_hashes)
        duplicate_indices = np.flatnonzero(np.diff(ngram_hashes[order]) == 0)
        repeated_ends = ngram_ends[
            order[np.concatenate([duplicate_indices, duplicate_indices + 1])]
        ]
        covered = np.zeros(len(self.starts), bool)
        for offset in range(REPEAT_WINDOW):
            covered[repeated_ends - offset] = True
        return covered

    def n_repeat_words(self) -> np.ndarray:
        return self.words.count_where(self.is_repeated())
