from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.comparison import read_rows
from tests.llm.corpora import generate_prose, make_dirty_documents, with_edge_case_texts
from wattloom.llm.cutting_stock import (
    first_fit,
    plan_patterns,
    price_patterns,
    solve_relaxation,
)
from wattloom.llm.packing import assemble_sequences, pack_pieces
from wattloom.llm.queries import packing_manifest
from wattloom.llm.tokens import DEFAULT_TOKENIZER, CachingEncoder, tokenize_into_pieces
from wattloom.runtime import create_small_dataframe


def read_tokenizer_json(name: str = DEFAULT_TOKENIZER) -> str:
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def tokenize_documents(texts: dict[int, str | None]) -> dict[int, list[int]]:
    tokenizer = Tokenizer.from_str(read_tokenizer_json())
    return {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for doc_id, text in texts.items()
    }


def validate_sequence_lengths(pieces: list) -> list[int]:
    """Assert that sequence IDs and offsets are contiguous, and return each sequence's unpadded length."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    assert list(lengths) == list(range(len(lengths)))
    return list(lengths.values())


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_caching_encoder_matches_tokenizer(name):
    rng = np.random.default_rng(1)
    tokenizer = Tokenizer.from_str(read_tokenizer_json(name))
    whitespace = [
        chr(code_point) for code_point in range(0x3001) if chr(code_point).isspace()
    ]
    fragments = [
        *whitespace,
        *[" "] * 20,
        "word",
        "'s",
        "'",
        "12",
        "é",
        "中",
        "😀",
        "!",
        "\x7f",
        "<|endoftext|>",
        "©",
        "—",
    ]
    encoder = CachingEncoder(read_tokenizer_json(name), np.dtype("<u4"))
    for texts in (
        [None, ""],
        ["a\n", " ", "b", " ", " c"],
        ["".join(rng.choice(fragments, 12)) for _ in range(3000)],
    ):
        encoded = encoder.encode(pa.array(["skipped", *texts])[1:])
        for index, text in enumerate(texts):
            assert (
                encoded.of(index).tolist()
                == tokenizer.encode(text or "", add_special_tokens=False).ids
            )


def test_pricing_finds_max_value_pattern():
    lengths = np.array([3, 5, 7, 11])
    prices = np.array([0.14, 0.27, -0.1, 0.6])
    pattern_values = [
        prices @ counts
        for counts in product(range(8), repeat=4)
        if lengths @ counts <= 23
    ]
    max_value, patterns = price_patterns(lengths, prices, 23)
    assert max_value == pytest.approx(max(pattern_values)) and patterns[0] == (
        5,
        5,
        5,
        5,
        3,
    )


def test_column_generation_is_optimal_on_first_fit_worst_case():
    demand = {51: 6000, 27: 6000, 26: 6000, 23: 12_000}
    assert (
        sum(n_sequences for _, n_sequences in first_fit(demand, 100, whole=True))
        == 11_000
    )
    assert sum(n_sequences for _, n_sequences in plan_patterns(demand, 100)) == 9000


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    st.dictionaries(
        st.integers(1, 40),
        st.integers(1, 30) | st.integers(1, 10**12),
        min_size=1,
        max_size=12,
    )
)
def test_plan_meets_demand_and_is_near_lower_bound(demand):
    plan = plan_patterns(demand, 40)
    packed_counts = Counter()
    for pattern, n_sequences in plan:
        assert sum(pattern) <= 40 and n_sequences > 0
        packed_counts.update(
            {length: count * n_sequences for length, count in Counter(pattern).items()}
        )
    lower_bound = solve_relaxation(demand, 40, 100)[1]
    assert packed_counts == demand
    assert (
        lower_bound * (1 - 1e-9)
        <= sum(n for _, n in plan)
        <= lower_bound * (1 + 1e-6) + len(demand)
    )


def test_documents_round_trip_through_packed_sequences(session):
    texts = with_edge_case_texts(
        [generate_prose(seed % 40, seed % 40) for seed in range(120)]
    )
    packed_df = pack_pieces(
        tokenize_into_pieces(make_dirty_documents(session, texts), 64, id_bytes=2), 64
    )
    pieces = packed_df.collect()
    restored = defaultdict(list)
    assembled = assemble_sequences(packed_df, 64, pad_id=7, id_bytes=2).collect()
    sequences = {row.sequence_id: np.frombuffer(row.ids, "<u2") for row in assembled}
    for piece in sorted(pieces):
        restored[piece.doc_id] += sequences[piece.sequence_id][piece.offset :][
            : piece.length
        ].tolist()
    assert restored == tokenize_documents(texts)
    for sequence_id, length in enumerate(validate_sequence_lengths(pieces)):
        assert (
            sequences[sequence_id][length:].tolist() == [7] * (64 - length)
            and len(sequences[sequence_id]) == 64
        )


def test_manifest_has_correct_checksums_and_low_padding(spark, sample_folder):
    ids_by_doc = tokenize_documents(
        {row["doc_id"]: row["text"] for row in read_rows(sample_folder, "documents")}
    )
    pieces = packing_manifest(spark, sample_folder).collect()
    for piece in pieces:
        ids = np.array(ids_by_doc[piece.doc_id], "<u4")
        assert (piece.ids_crc32, piece.doc_tokens) == (
            zlib.crc32(ids[piece.start :][: piece.length]),
            len(ids),
        )
    lengths = validate_sequence_lengths(pieces)
    assert (
        sum(lengths) == sum(map(len, ids_by_doc.values())) > 0.99 * 1024 * len(lengths)
        and max(lengths) == 1024
    )


def test_pack_pieces_edge_cases(spark):
    schema = (
        "doc_id long, start long, length long, rank string, offset string, piece string"
    )
    rows = [(1, 0, length, "a", "b", "c") for length in (4, 4, 4, 4, 0, None)] + [
        (None, None, 8, "a", "b", "c")
    ]
    packed = pack_pieces(create_small_dataframe(spark, rows, schema), 8).collect()
    assert validate_sequence_lengths(packed) == [8, 8, 8] and {
        (row.rank, row.piece) for row in packed
    } == {("a", "c")}
    with pytest.raises(ValueError, match="between 1 and 7"):
        pack_pieces(create_small_dataframe(spark, rows, schema), 7)
    assert (
        pack_pieces(
            tokenize_into_pieces(make_dirty_documents(spark, {}), 8), 8
        ).collect()
        == []
    )
