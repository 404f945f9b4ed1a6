"""Deduplicate passages using content-defined chunking.

A rolling gear hash (Xia et al., "FastCDC", 2016) is computed over the bytes of each text, and a chunk boundary is
placed wherever the hash is the minimum of a sliding window (Schleimer et al., "Winnowing", 2003). Boundaries depend
only on nearby bytes, so an insertion changes only the surrounding chunks. Unlike a hash mask, the window also bounds
the distance between boundaries, so a long enough passage cannot be missed. Chunks are then compared by digest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    get,
    lag,
    lead,
    lit,
    octet_length,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from wattloom.llm.corpus import deduplicate_documents, broadcast_if_small
from wattloom.llm.texts import (
    GOLDEN_RATIO_64,
    map_texts,
    mix64,
    span_hashes,
    encode_utf8,
)
from wattloom.runtime import materialize

GEAR_BYTES = 16

_GEAR_TABLE = mix64(np.arange(1, 257, dtype=np.uint64) * GOLDEN_RATIO_64).astype(
    np.uint16
)
_SPANS_TYPE = "array<struct<start: int, end: int>>"


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute the 16-bit rolling ``hash = (hash << 1) + gear[byte]`` at each byte. It covers the last 16 bytes."""
    hashes, width = _GEAR_TABLE[data], 1
    while width < GEAR_BYTES:
        hashes[width:] += hashes[:-width] << width
        width *= 2
    return hashes


def _sliding_extreme(reducer: np.ufunc, values: np.ndarray, window: int) -> np.ndarray:
    width = 1
    while width < window:
        step = min(width, window - width)
        values = reducer(values[:-step], values[step:])
        width += step
    return values


def chunk_texts(texts: pa.Array, window: int) -> tuple[np.ndarray, ...]:
    """Return each chunk's text index, start and end byte offsets within that text, and digest.

    Boundaries fall after whitespace if the window contains any, and never inside a UTF-8 character.
    """
    padding = max(window, GEAR_BYTES)
    data, offsets = encode_utf8(texts, after=bytes(padding))
    text_ends = offsets[1:] - padding
    prev_bytes = np.concatenate([np.zeros(padding, np.uint8), data[:-1]])
    cut_penalties = (
        np.uint8(1)
        + (prev_bytes[padding - 1 :] > 0x20)
        + np.uint8(2) * (data & 0xC0 == 0x80)
    )
    costs = (
        cut_penalties.astype(np.uint32) << 16 | gear_hashes(prev_bytes)[padding - 1 :]
    )
    # A window that extends past its text has its minimum in the padding, so adjacent texts have no effect.
    costs[(text_ends[:, None] + np.arange(padding)).ravel()] = 0
    min_costs = _sliding_extreme(np.minimum, np.pad(costs, window - 1), window)
    cuts = np.flatnonzero(
        (costs == _sliding_extreme(np.maximum, min_costs, window)) & (costs > 0)
    )
    # Text that repeats with a short period keeps producing the same minimum, so keep it as one chunk.
    cuts = cuts[
        (np.diff(costs[cuts], prepend=0) != 0) | (np.diff(cuts, prepend=0) > window)
    ]

    starts = np.union1d(cuts, offsets[:-1][offsets[:-1] < text_ends])
    text_indices = np.searchsorted(offsets, starts, side="right") - 1
    ends = np.minimum(np.append(starts, len(data))[1:], text_ends[text_indices])
    return (
        text_indices,
        starts - offsets[text_indices],
        ends - offsets[text_indices],
        span_hashes(data, starts, ends),
    )


def _find_duplicate_chunks(docs: DataFrame, window: int) -> DataFrame:
    """Return ``doc_id``, ``start``, ``end`` and ``is_later`` for every chunk whose digest occurs more than once.

    Duplicates within an input batch are resolved locally and assigned evenly distributed keys. Only the first
    occurrence in each batch is shuffled by digest, so a very common passage does not cause partition skew.
    """

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            sorted_batch = batch.take(pc.sort_indices(batch["doc_id"]))
            text_indices, starts, ends, digests = chunk_texts(
                sorted_batch["text"], window
            )
            doc_ids = sorted_batch["doc_id"].to_numpy()[text_indices]
            _, first_indices, counts = np.unique(
                digests, return_index=True, return_counts=True
            )
            copies = np.zeros(len(doc_ids), np.int32)
            copies[first_indices] = counts
            position_hashes = mix64(
                doc_ids.view(np.uint64) * GOLDEN_RATIO_64 + starts.view(np.uint64)
            )
            keys = np.where(copies > 0, digests, position_hashes).view(np.int64)
            yield {
                "key": keys,
                "doc_id": doc_ids,
                "start": starts,
                "end": ends,
                "copies": copies,
            }

    chunks = map_texts(
        docs, chunk_batches, "key long, doc_id long, start int, end int, copies int"
    )
    key_window = Window.partitionBy("key").orderBy("doc_id", "start")
    flagged = chunks.withColumns(
        {
            "is_later": (col("copies") == 0)
            | lag("start").over(key_window).isNotNull(),
            "has_later": (col("copies") > 1)
            | lead("start").over(key_window).isNotNull(),
        }
    )
    return flagged.where("is_later OR has_later").select(
        "doc_id", "start", "end", "is_later"
    )


def _merge_adjacent_chunks(chunks: Column, min_bytes: int) -> Column:
    """Merge adjacent chunks of a sorted array into spans, keeping those of at least ``min_bytes``."""
    first_chunks = F.filter(
        chunks, lambda chunk, i: ~chunk["start"].eqNullSafe(get(chunks, i - 1)["end"])
    )
    last_chunks = F.filter(
        chunks, lambda chunk, i: ~chunk["end"].eqNullSafe(get(chunks, i + 1)["start"])
    )
    spans = zip_with(
        first_chunks,
        last_chunks,
        lambda first, last: struct(first["start"], last["end"]),
    ).cast(_SPANS_TYPE)
    return F.filter(spans, lambda span: span["end"] - span["start"] >= min_bytes)


def _total_span_bytes(spans: Column) -> Column:
    return aggregate(
        spans,
        lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    starts = concat(array(lit(0)), spans["end"])
    ends = concat(spans["start"], array(octet_length(text)))

    def concat_remaining_segments(data: Column) -> Column:
        segments = zip_with(
            starts,
            ends,
            lambda start, end: substring(data, start + 1, end - start).cast("string"),
        )
        return array_join(segments, "")

    # Wrap in a single-element array so the binary cast is evaluated once instead of once per span.
    return transform(array(text.cast("binary")), concat_remaining_segments)[0]


def deduplicate_passages(
    docs: DataFrame, window: int = 80, min_bytes: int = 100
) -> DataFrame:
    """Remove runs of duplicate chunks, keeping each chunk's first occurrence by document ID and then offset.

    Chunks average about half of ``window`` bytes. Runs shorter than ``min_bytes`` are ignored to preserve common
    phrases. A duplicate passage of ``min_bytes + 2 * window + 16`` bytes (about 45 words) is always detected, unless
    it repeats with a period shorter than the window. Up to ``window + 16`` bytes may remain at its ends.

    Returns ``doc_id``, the remaining ``text``, ``removed_spans`` (byte offsets in the original), ``removed_bytes``
    and ``repeated_bytes``, which includes first occurrences. Null and empty texts are unchanged, and a later
    duplicate of an entire text becomes empty. See ``corpus.deduplicate_documents`` for the handling of null IDs,
    duplicate IDs and extra columns.
    """
    if window < 4:
        raise ValueError("The window must be able to hold any character")
    docs = deduplicate_documents(docs)
    span = struct("start", "end")
    removed_spans = col("removed_spans")
    chunks_by_doc = _find_duplicate_chunks(docs, window).groupBy("doc_id")
    duplicate_spans = chunks_by_doc.agg(
        sort_array(collect_list(span)).alias("repeated"),
        sort_array(collect_list(when(col("is_later"), span))).alias("later"),
    ).select(
        "doc_id",
        _merge_adjacent_chunks(col("later"), min_bytes).alias("removed_spans"),
        _total_span_bytes(_merge_adjacent_chunks(col("repeated"), min_bytes)).alias(
            "repeated_bytes"
        ),
    )
    passages = materialize(
        duplicate_spans.where("repeated_bytes > 0"), "repeated-passages"
    )
    return docs.join(
        broadcast_if_small(passages, 32 * size(removed_spans)), "doc_id", "left"
    ).select(
        "doc_id",
        when(size(removed_spans) > 0, _remove_spans(col("text"), removed_spans))
        .otherwise(col("text"))
        .alias("text"),
        coalesce(removed_spans, array().cast(_SPANS_TYPE)).alias("removed_spans"),
        coalesce(_total_span_bytes(removed_spans), lit(0)).alias("removed_bytes"),
        coalesce("repeated_bytes", lit(0)).alias("repeated_bytes"),
    )
