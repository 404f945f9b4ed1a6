"""Tokenize documents and split their token ids into pieces that fit a training sequence."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from wattloom.llm.corpus import deduplicate_documents
from wattloom.llm.texts import (
    RaggedArray,
    sizes_to_bounds,
    map_texts,
    positions_within_runs,
    release_memory,
    encode_utf8,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_SLICE_BYTES = 2 << 20
_MAX_CACHE_BYTES = 32 << 20
_WORDS_PER_RUN = 256
# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_IS_WORD_START_BYTE = np.array(
    [byte > 0x20 and byte not in _UNICODE_SPACE_LEAD_BYTES for byte in range(256)]
)


def _token_sizes(config: dict) -> np.ndarray | None:
    """Return the byte length of each token, indexed by token id.

    Returns None unless tokens reproduce the input bytes exactly and never cross the boundary before a
    space-prefixed word.
    """
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    added_tokens = config["added_tokens"]
    is_plain_bpe = (
        (config["normalizer"], pre_tokenizer.get("type"), model.get("type"))
        == (None, "ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and not any(
            " " in token["content"] or token["lstrip"] or token["rstrip"]
            for token in added_tokens
        )
        and model["vocab"].keys() >= set(ByteLevel.alphabet())
    )
    if not is_plain_bpe:
        return None
    sizes = {token_id: len(token) for token, token_id in model["vocab"].items()}
    sizes |= {token["id"]: len(token["content"].encode()) for token in added_tokens}
    return np.bincount(list(sizes), list(sizes.values())).astype(np.int64)


def _is_before_word(data: np.ndarray) -> np.ndarray:
    """Return a mask over all offsets, including the end offset, marking each space that precedes a word."""
    spaces = np.flatnonzero(data[:-1] == 0x20)
    mask = np.zeros(len(data) + 1, bool)
    mask[spaces] = _IS_WORD_START_BYTE[data[spaces + 1]]
    return mask


def _to_string_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return RaggedArray(data, bounds).to_bytes().view(pa.large_string())


class CachingEncoder:
    """A tokenizer wrapper that caches token ids per distinct word when doing so cannot change the output."""

    def __init__(self, tokenizer_json: str, id_type: np.dtype):
        # Spark already runs a task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._id_type = id_type
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_sizes = _token_sizes(json.loads(tokenizer_json))
        self._forget()

    def encode(self, texts: pa.Array) -> RaggedArray:
        if self._token_sizes is None:
            return self._ask(texts.fill_null(""))
        data, bounds = encode_utf8(texts, after=b"")
        is_split = _is_before_word(data)
        is_split[bounds] = True
        splits = np.flatnonzero(is_split)
        words = _to_string_array(data, splits).dictionary_encode()
        _, offsets, ids = self._ids_of(words.dictionary).take(words.indices).buffers()
        id_bounds = (
            np.frombuffer(offsets, np.int64, len(splits))[
                np.searchsorted(splits, bounds)
            ]
            // self._id_type.itemsize
        )
        return RaggedArray(np.frombuffer(ids, self._id_type, id_bounds[-1]), id_bounds)

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.large_string()), pa.array(
            [], pa.large_binary()
        )

    def _ask(self, texts: pa.Array) -> RaggedArray:
        encodings = (
            self._tokenizer.encode_batch_fast([text.as_py()], add_special_tokens=False)[
                0
            ]
            for text in texts
        )
        ids = [np.array(encoding.ids, self._id_type) for encoding in encodings]
        return RaggedArray(
            np.concatenate([np.zeros(0, self._id_type), *ids]),
            sizes_to_bounds(list(map(len, ids))),
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Look up token ids for distinct words. Cache misses are tokenized in runs, then split by byte length."""
        if self._words.nbytes + self._ids.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        cache_indices = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        uncached = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(uncached))

        data, bounds = encode_utf8(uncached, after=b"")
        continues_run = _is_before_word(data)[bounds] & (np.diff(bounds, append=0) > 1)
        continues_run[::_WORDS_PER_RUN] = False
        ids = self._ask(_to_string_array(data, bounds[~continues_run])).values
        ids_by_word = RaggedArray(
            ids, np.searchsorted(sizes_to_bounds(self._token_sizes[ids]), bounds)
        ).to_bytes()
        self._words, self._ids = pa.concat_arrays(
            [self._words, uncached]
        ), pa.concat_arrays([self._ids, ids_by_word])
        return self._ids.take(cache_indices)


def tokenize_into_pieces(
    docs: DataFrame,
    max_length: int,
    tokenizer_path: str | None = None,
    eos_id: int = 0,
    id_bytes: int = 4,
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and split the result only at multiples of ``max_length`` tokens.

    Returns one row per piece with ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids`` (unsigned
    little-endian integers of ``id_bytes`` each). The tokenizer is loaded from a ``tokenizers`` JSON file, by default
    in ``$TOKENIZER_DIR``. A null or empty text produces only the EOS token. See ``corpus.deduplicate_documents`` for
    how missing or duplicate document ids and extra columns are handled.
    """
    config = Path(
        tokenizer_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    ).read_text(encoding="utf-8")
    if max(Tokenizer.from_str(config).get_vocab_size() - 1, eos_id) >= 256**id_bytes:
        raise ValueError(f"The tokenizer's ids do not fit into {id_bytes} bytes")
    broadcast_config = docs.sparkSession.sparkContext.broadcast(config)
    id_type = np.dtype(f"<u{id_bytes}")

    def tokenize_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        encoder = None
        for batch in batches:
            encoder = encoder or CachingEncoder(broadcast_config.value, id_type)
            release_memory()
            encoded = encoder.encode(batch["text"])
            ids = np.insert(encoded.values, encoded.bounds[1:], eos_id)
            doc_tokens = encoded.sizes + 1
            n_pieces = -(-doc_tokens // max_length)
            starts = max_length * positions_within_runs(n_pieces)
            totals = np.repeat(doc_tokens, n_pieces)
            lengths = np.minimum(totals - starts, max_length)
            yield {
                "doc_id": np.repeat(batch["doc_id"].to_numpy(), n_pieces),
                "start": starts,
                "length": lengths,
                "doc_tokens": totals,
                "ids": RaggedArray(ids, sizes_to_bounds(lengths)).to_bytes(),
            }

    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    return map_texts(
        deduplicate_documents(docs), tokenize_partition, schema, _SLICE_BYTES
    )
