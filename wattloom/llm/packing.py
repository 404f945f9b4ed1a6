"""Pack token pieces into training sequences with little padding.

Only the length histogram is collected to the driver. A linear program turns it into packing patterns, and each piece
is assigned to a slot by its rank among pieces of the same length.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    least,
    lit,
    pmod,
    row_number,
    rpad,
    sort_array,
    struct,
    xxhash64,
)

from wattloom.llm.cutting_stock import MAX_ROUNDS, Pattern, plan_patterns
from wattloom.runtime import (
    get_cluster_parallelism,
    materialize,
    create_small_dataframe,
)

_SALT_BUCKETS_PER_TASK = 8


def _rank_within_length(pieces: DataFrame, demand: Mapping[int, int]) -> DataFrame:
    """Return each ``piece`` with its ``length`` and its zero-based ``rank`` among pieces of that length.

    Skewed lengths, such as that of full pieces, are salted into buckets that are ranked independently. There are at
    most eight buckets per task plus one per length, which bounds the size of both broadcast tables.
    """
    spark = pieces.sparkSession
    rows_per_bucket = sum(demand.values()) / (
        _SALT_BUCKETS_PER_TASK * get_cluster_parallelism(spark)
    )
    buckets_per_length = [
        (length, math.ceil(count / rows_per_bucket)) for length, count in demand.items()
    ]
    salted = (
        pieces.select(
            "length",
            struct("*").alias("piece"),
            xxhash64("doc_id", "start").alias("draw"),
        )
        .join(
            broadcast(
                create_small_dataframe(
                    spark, buckets_per_length, "length long, lanes long"
                )
            ),
            "length",
        )
        .withColumn("lane", pmod("draw", "lanes"))
    )
    preceding_rows = F.sum("count").over(
        Window.partitionBy("length").orderBy("lane")
    ) - col("count")
    bucket_offsets = (
        salted.groupBy("length", "lane")
        .count()
        .select("length", "lane", preceding_rows.alias("before"))
    )
    rank_in_bucket = (
        row_number().over(
            Window.partitionBy("length", "lane").orderBy("draw", "piece.doc_id")
        )
        - 1
    )
    ranked = salted.withColumn("rank", rank_in_bucket).join(
        broadcast(bucket_offsets), ["length", "lane"]
    )
    return ranked.select("piece", "length", (col("before") + col("rank")).alias("rank"))


def _build_placements(
    spark: SparkSession, plan: Sequence[tuple[Pattern, int]]
) -> DataFrame:
    """Return one row per pattern and piece length, with its rank range and its first piece's sequence and offset."""
    placements = []
    next_rank = Counter()
    first_sequence = 0
    for pattern, n_sequences in plan:
        offset = 0
        for length, n_slots in Counter(pattern).items():
            placements.append(
                (
                    length,
                    next_rank[length],
                    next_rank[length] + n_sequences * n_slots,
                    n_slots,
                    first_sequence,
                    offset,
                )
            )
            next_rank[length] += n_sequences * n_slots
            offset += length * n_slots
        first_sequence += n_sequences
    columns = (
        "length",
        "first_rank",
        "end_rank",
        "copies",
        "first_sequence",
        "first_offset",
    )
    return create_small_dataframe(
        spark, placements, ", ".join(f"{name} long" for name in columns)
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, max_rounds: int = MAX_ROUNDS
) -> DataFrame:
    """Assign each piece (``doc_id``, ``start``, ``length``) a ``sequence_id`` and ``offset``, both contiguous from 0.

    Raising ``max_rounds`` of column generation may reduce padding, but every piece is placed regardless. Extra
    columns are passed through, and existing ``sequence_id`` and ``offset`` columns are overwritten. Duplicate rows
    are placed separately. Pieces with a null or zero length are dropped, and a piece longer than ``capacity`` raises
    an error. Empty input gives an empty result.
    """
    nonempty_pieces = materialize(
        pieces.where("length > 0").drop("sequence_id", "offset"), "token-pieces"
    )
    length_counts = nonempty_pieces.groupBy(least("length", lit(capacity + 1))).count()
    demand = dict(length_counts.collect())
    # Safe to broadcast: the plan has at most a few patterns per length, regardless of the number of pieces.
    placements = broadcast(
        _build_placements(
            pieces.sparkSession, plan_patterns(demand, capacity, max_rounds)
        )
    )
    assigned = (
        _rank_within_length(nonempty_pieces, demand)
        .join(placements, "length")
        .where("rank >= first_rank AND rank < end_rank")
    )
    return assigned.selectExpr(
        "piece.*",
        "first_sequence + (rank - first_rank) DIV copies AS sequence_id",
        "first_offset + (rank - first_rank) % copies * length AS offset",
    )


def assemble_sequences(
    packed: DataFrame, capacity: int, pad_id: int = 0, id_bytes: int = 4
) -> DataFrame:
    """Return padded ``ids`` per ``sequence_id``, with the ``doc_ids`` and ``lengths`` needed for an attention mask."""
    pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    by_sequence = packed.groupBy("sequence_id").agg(pieces)
    return by_sequence.select(
        "sequence_id",
        rpad(
            concatenated_ids,
            capacity * id_bytes,
            lit(pad_id.to_bytes(id_bytes, "little")),
        ).alias("ids"),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.length").alias("lengths"),
    )
