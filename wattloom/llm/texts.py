"""Words and their hashes as arrays, for tasks that work on about a megabyte of text at a time.

A word is a run of characters other than the space and U+0009 to U+000D. Words, lines and word sequences are
identified by 64-bit hashes.
"""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wattloom.runtime import configure, ship_task_code

SLICE_BYTES = 1 << 20

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_MAX_BUFFERED_KEYS = 1 << 22


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers, one to one."""
    values = values ^ (values >> 30)
    values *= _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Where consecutive runs of these sizes begin, followed by the end of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def positions_within_runs(sizes: np.ndarray) -> np.ndarray:
    """0, 1, ... within each of consecutive runs of these sizes."""
    bounds = sizes_to_bounds(sizes)
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], sizes)


class RaggedArray(NamedTuple):
    """A list of values per document: that of document ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def from_bytes(cls, lists: Sequence[bytes], dtype: type[np.generic]) -> RaggedArray:
        values = np.frombuffer(b"".join(lists), dtype)
        return cls(values, sizes_to_bounds(list(map(len, lists))) // values.itemsize)

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The document of each value."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.sizes)

    def of(self, document: int) -> np.ndarray:
        return self.values[self.bounds[document] : self.bounds[document + 1]]

    def total(self, amounts: np.ndarray) -> np.ndarray:
        """Per document, the sum of an amount given for each value."""
        totals = np.zeros(
            len(self.bounds) - 1, np.float64 if amounts.dtype.kind == "f" else np.int64
        )
        filled = self.sizes > 0
        totals[filled] = np.add.reduceat(
            amounts, self.bounds[:-1][filled], dtype=totals.dtype
        )
        return totals

    def count_where(self, chosen: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(chosen), self.bounds))

    def where(self, chosen: np.ndarray) -> RaggedArray:
        places = np.flatnonzero(chosen)
        return RaggedArray(self.values[places], np.searchsorted(places, self.bounds))

    def previous(self, amounts: np.ndarray, at_start: float) -> np.ndarray:
        """For each value, the amount of the one before it in the same document."""
        shifted = np.roll(amounts, 1)
        shifted[self.bounds[:-1][self.sizes > 0]] = at_start
        return shifted

    def distinct(self) -> RaggedArray:
        """Each document's distinct values, in ascending order."""
        values = self.values.copy()
        for start, end in pairwise(self.bounds.tolist()):
            values[start:end].sort()
        first = values != np.roll(values, 1)
        first[self.bounds[:-1][self.sizes > 0]] = True
        return RaggedArray(values, self.bounds).where(first)

    def to_lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(
            self.bounds.astype(np.int32), self.values.view(np.int64)
        )

    def to_bytes(self) -> pa.LargeBinaryArray:
        buffers = [
            None,
            pa.py_buffer(self.bounds * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self.bounds) - 1, buffers)


def encode_utf8(
    texts: pa.Array, after: bytes = b"\n", lower: bool = False
) -> RaggedArray:
    """The bytes of each text followed by ``after``. Null counts as empty, and ``lower`` affects only A to Z."""
    encoded = pa.concat_arrays([texts]).cast(pa.large_binary()).fill_null(b"")
    joined = pc.binary_join_element_wise(
        encoded, pa.scalar(b"", encoded.type), pa.scalar(after, encoded.type)
    )
    _, offsets, data = joined.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(joined) + 1)
    values = np.frombuffer(data, np.uint8, bounds[-1])
    # Arrow's own ascii_lower reads the wrong bytes from a slice that has been cast.
    return RaggedArray(
        (
            values | (values - np.uint8(ord("A")) < 26) * np.uint8(0x20)
            if lower
            else values
        ),
        bounds,
    )


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each ``data[start:end]``, made from eight bytes at a time."""
    octets = np.ndarray(
        len(data) + 1,
        "<u8",
        np.concatenate([data, np.zeros(8, np.uint8)]),
        strides=(1,),
    )
    lengths = ends - starts
    hashes = mix64(
        (octets[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.view(np.uint64) * GOLDEN_RATIO_64
    )
    longer = np.flatnonzero(lengths > 8)
    n_more = (lengths[longer] - 1) // 8
    span = np.repeat(longer, n_more)
    skipped = 8 * (positions_within_runs(n_more) + 1)
    more = (
        octets[starts[span] + skipped]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span] - skipped, 8)]
    )
    terms = mix64(more + skipped.view(np.uint64) * _MULTIPLIERS[0])
    hashes[longer] = mix64(
        hashes[longer] + np.add.reduceat(terms, sizes_to_bounds(n_more)[:-1])
    )
    return hashes


def word_spans(text: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words start and end, in texts that are each followed by white space."""
    in_word = (text.values != 0x20) & (text.values - np.uint8(0x09) > 0x0D - 0x09)
    edges = np.flatnonzero(np.diff(in_word, prepend=False))
    return edges[::2].copy(), edges[1::2].copy()


def hash_lowercase_words(texts: pa.Array) -> RaggedArray:
    """The hashes of each text's words, with A to Z in lower case."""
    text = encode_utf8(texts, lower=True)
    starts, ends = word_spans(text)
    return RaggedArray(
        span_hashes(text.values, starts, ends), np.searchsorted(starts, text.bounds)
    )


def hash_ngrams(words: RaggedArray, longest: int) -> list[np.ndarray]:
    """For n from 1 up, the hash of the n words that end at each word, padded at a document's start."""
    grams = [words.values]
    for n in range(2, longest + 1):
        grams.append(
            mix64(words.previous(grams[-1], n) * GOLDEN_RATIO_64 + words.values)
        )
    return grams


def hash_shingles(words: RaggedArray, width: int) -> RaggedArray:
    """The hashes of all runs of ``width`` words. A document with fewer words is one run."""
    complete = positions_within_runs(words.sizes) >= np.repeat(
        np.minimum(words.sizes, width) - 1, words.sizes
    )
    return RaggedArray(hash_ngrams(words, width)[-1], words.bounds).where(complete)


class CountTable(NamedTuple):
    """Counts by hash, in ascending order of the signed hashes. An absent hash counts zero."""

    keys: np.ndarray
    counts: np.ndarray

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.keys):
            return np.zeros(len(hashes), self.counts.dtype)
        wanted, inverse = np.unique(hashes.view(np.int64), return_inverse=True)
        places = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return (self.counts[places] * (self.keys[places] == wanted))[inverse]


def broadcast_counts(bounded: DataFrame) -> Broadcast:
    """The fields of a ``CountTable``, from rows of ``key`` and ``count`` whose number the caller has bounded."""
    keys, counts = (
        values.to_numpy() for values in bounded.select("key", "count").toArrow().columns
    )
    order = np.argsort(keys)
    return bounded.sparkSession.sparkContext.broadcast((keys[order], counts[order]))


def _flush_key_counts(held: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    keys = np.concatenate(held)
    held.clear()
    keys.sort()
    firsts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])).astype(np.uint32)
    return keys[firsts], np.diff(firsts, append=np.uint32(len(keys)))


def preaggregate_counts(
    keys: Iterable[np.ndarray],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sorted distinct keys with their counts, for a few million keys at a time: aggregation before a shuffle."""
    held, n_held = [], 0
    for more in keys:
        held.append(more)
        n_held += len(more)
        if n_held >= _MAX_BUFFERED_KEYS:
            yield _flush_key_counts(held)
            n_held = 0
    if n_held:
        yield _flush_key_counts(held)


def release_memory() -> None:
    """Hand freed memory back to the system. Workers are reused, and each allocator would keep its own peak."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(
        c_library := ctypes.CDLL(None), "malloc_trim"
    ):
        c_library.malloc_trim(0)


def _slice_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        before = sizes_to_bounds(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        )[:-1]
        firsts = np.flatnonzero(np.diff(before // slice_bytes, prepend=-1))
        for start, end in pairwise([*firsts, len(batch)]):
            yield batch.slice(start, end - start)


def map_texts(
    docs: DataFrame,
    task: Callable[[Iterator[pa.RecordBatch]], Iterable[Mapping]],
    schema: StructType | str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Run ``task`` on each partition. It gets slices of whole rows, sized by ``text``, and yields named columns."""
    ship_task_code()
    configure(docs.sparkSession)
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    layout = to_arrow_schema(struct)

    def results(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in task(_slice_batches(batches, slice_bytes)):
            yield pa.record_batch([columns[name] for name in layout.names], layout)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from results(batches)
        release_memory()

    return docs.mapInArrow(run, struct)


def batch_to_columns(batch: pa.RecordBatch) -> dict[str, pa.Array]:
    return dict(zip(batch.schema.names, batch.columns, strict=True))
