from __future__ import annotations

import zlib
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql.functions import col, lit, nullif

from tests.comparison import read_rows
from tests.llm.corpora import generate_prose, make_dirty_documents, with_edge_case_texts
from wattloom.llm.queries import shard_manifest
from wattloom.llm.sharding import shard_by_bytes, write_shards


def sort_and_validate_shards(rows: list) -> tuple[list, Counter]:
    """Assert that slots are contiguous, and return the rows sorted by (shard, slot) and the bytes per shard."""
    sorted_rows = sorted(rows, key=lambda row: (row.shard, row.slot))
    next_slot = Counter()
    sizes = Counter()
    for row in sorted_rows:
        assert row.slot == next_slot[row.shard]
        next_slot[row.shard] += 1
        sizes[row.shard] += row.size
    return sorted_rows, sizes


def test_shards_are_balanced_on_skewed_keys_regardless_of_shuffle_partitions(
    spark, tmp_path
):
    high_parallelism_session = spark.newSession()
    high_parallelism_session.conf.set("spark.sql.shuffle.partitions", "23")
    sizes_per_session = []
    for session in (spark, high_parallelism_session):
        docs = session.range(-10_000, 20_000).selectExpr(
            "id * id * id AS doc_id", "repeat('é', pmod(id, 30)) AS text"
        )
        sharded_df = shard_by_bytes(docs, 3, key=col("doc_id"))
        sorted_rows, sizes = sort_and_validate_shards(sharded_df.collect())
        assert [row.doc_id for row in sorted_rows] == [
            i**3 for i in range(-10_000, 20_000)
        ]
        assert all(
            abs(sizes[shard] / (sizes.total() / 3) - 1) <= 0.001 for shard in range(3)
        )
        sizes_per_session.append(sizes)
    assert sizes_per_session[0] == sizes_per_session[1]
    files = sorted(
        Path(write_shards(sharded_df, str(tmp_path))).glob("shard=*/*.parquet")
    )
    assert [
        text for file in files for text in pq.read_table(file)["text"].to_pylist()
    ] == [row.text for row in sorted_rows]


def test_handles_edge_case_rows_and_more_shards_than_documents(spark):
    texts = with_edge_case_texts([generate_prose(1, 20)] * 5)
    docs = make_dirty_documents(spark, texts)
    sorted_rows, sizes = sort_and_validate_shards(shard_by_bytes(docs, 40).collect())
    assert {row.doc_id: row.text for row in sorted_rows} == texts and len(
        sorted_rows
    ) == len(texts)
    assert all(
        row.size == len((row.text or "").encode()) + 16 and row["_part"] == {1: 2}
        for row in sorted_rows
    )
    assert sizes.keys() <= set(range(40))


def test_equal_keys_share_a_shard_and_nulls_sort_first(spark):
    key = nullif(col("doc_id") % 3, lit(2))
    sorted_rows, _ = sort_and_validate_shards(
        shard_by_bytes(
            make_dirty_documents(spark, dict.fromkeys(range(6), "same")), 3, key
        ).collect()
    )
    assert [(row.shard, row.doc_id) for row in sorted_rows] == [
        (0, 2),
        (0, 5),
        (1, 0),
        (1, 3),
        (2, 1),
        (2, 4),
    ]


def test_manifest_lists_all_documents_with_single_shuffle(spark, sample_folder, capsys):
    manifest = shard_manifest(spark, sample_folder)
    manifest.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    sorted_rows, sizes = sort_and_validate_shards(manifest.collect())
    checksums = {
        row["doc_id"]: zlib.crc32(row["text"].encode())
        for row in read_rows(sample_folder, "documents")
    }
    assert sorted((row.doc_id, row.text_crc32) for row in sorted_rows) == sorted(
        checksums.items()
    )
    assert all(
        abs(sizes[shard] - sizes.total() / 40) <= max(row.size for row in sorted_rows)
        for shard in range(40)
    )


def test_empty_input_returns_no_rows(spark):
    assert shard_by_bytes(make_dirty_documents(spark, {}), 4).collect() == []
