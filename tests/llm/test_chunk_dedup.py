from __future__ import annotations

from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    generate_prose,
    make_dirty_documents,
    with_edge_case_texts,
)
from wattloom.llm.chunk_dedup import chunk_texts, gear_hashes, deduplicate_passages


def split_chunks(text: str | None) -> list[bytes]:
    _, starts, ends, _ = chunk_texts(pa.array([text], pa.string()), 80)
    data = (text or "").encode()
    return [data[start:end] for start, end in zip(starts, ends, strict=True)]


def group_chunk_runs(
    chunks: list[bytes], duplicate_flags: list[bool]
) -> list[tuple[bool, bytes]]:
    """Merge consecutive chunks with the same flag into ``(is_duplicate, run)`` pairs.

    A run counts as a duplicate only if it is flagged and at least 100 bytes long.
    """
    runs = [
        (flag, b"".join(chunk for chunk, _ in run))
        for flag, run in groupby(zip(chunks, duplicate_flags), lambda x: x[1])
    ]
    return [(flag and len(run) >= 100, run) for flag, run in runs]


def test_gear_hashes_match_rolling_recurrence():
    data = np.frombuffer(generate_prose(1, 50).encode(), np.uint8)
    rolling_hash = 0
    expected = []
    for byte in data:
        rolling_hash = (2 * rolling_hash + int(gear_hashes(np.array([byte]))[0])) % (
            1 << 16
        )
        expected.append(rolling_hash)
    assert gear_hashes(data).tolist() == expected


def test_chunks_cover_text_on_character_boundaries_regardless_of_batch():
    text_indices, starts, ends, _ = chunk_texts(pa.array(EDGE_CASE_TEXTS), 80)
    for index, text in enumerate(EDGE_CASE_TEXTS):
        assert "".join(chunk.decode() for chunk in split_chunks(text)) == (text or "")
        assert (ends - starts)[text_indices == index].tolist() == list(
            map(len, split_chunks(text))
        )


def test_insertion_changes_only_nearby_chunks():
    text = generate_prose(2, 2000)
    before = split_chunks(text)
    after = split_chunks(f"{text[:3000]}inserted {text[3000:]}")
    assert len(before) > 200 and len(set(before) - set(after)) <= 4


def test_detects_276_byte_duplicate_passage_in_any_context():
    for seed in range(200):
        passage = generate_prose(seed, 80).encode()[:277].decode(errors="ignore")
        first_chunks, second_chunks = (
            split_chunks(
                generate_prose(seed + offset, 20)
                + passage
                + generate_prose(-seed - offset, 9)
            )
            for offset in (500, 900)
        )
        assert any(
            is_duplicate
            for is_duplicate, _ in group_chunk_runs(
                second_chunks, [chunk in first_chunks for chunk in second_chunks]
            )
        )


def test_deduplication_matches_sequential_reference(session):
    passage = generate_prose(3, 60)
    phrase = generate_prose(4, 8)
    texts_with_passage = [
        f"{generate_prose(10 + n, 5 * n)} {passage} {generate_prose(50 + n, 40)}"
        for n in range(20)
    ]
    texts = with_edge_case_texts(
        [
            *texts_with_passage,
            texts_with_passage[3],
            f"{generate_prose(5, 70)} then {generate_prose(5, 70)}",
            phrase,
            phrase,
            generate_prose(6, 300),
        ]
    )
    chunks_by_id = {doc_id: split_chunks(texts[doc_id]) for doc_id in sorted(texts)}
    chunk_counts = Counter(
        chunk for chunks in chunks_by_id.values() for chunk in chunks
    )
    seen = set()

    actual = {
        row.doc_id: row
        for row in deduplicate_passages(make_dirty_documents(session, texts)).collect()
    }
    assert actual.keys() == texts.keys()
    for doc_id, doc_chunks in chunks_by_id.items():
        removal_runs = group_chunk_runs(
            doc_chunks, [chunk in seen or bool(seen.add(chunk)) for chunk in doc_chunks]
        )
        repeat_runs, row = (
            group_chunk_runs(
                doc_chunks, [chunk_counts[chunk] > 1 for chunk in doc_chunks]
            ),
            actual[doc_id],
        )
        assert row.text == (
            texts[doc_id]
            and b"".join(
                run for is_removed, run in removal_runs if not is_removed
            ).decode()
        )
        assert [
            b"".join(doc_chunks)[start:end] for start, end in row.removed_spans
        ] == [run for is_removed, run in removal_runs if is_removed]
        assert row.repeated_bytes == sum(
            len(run) for is_duplicate, run in repeat_runs if is_duplicate
        )
    assert {doc_id for doc_id in range(25) if actual[doc_id].removed_bytes} == set(
        range(1, 22)
    )
    assert actual[20].text == "" and actual[0].repeated_bytes > 0


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_passages(make_dirty_documents(spark, {})).collect() == []
