"""Convert reply trees into formatted conversations. Runs entirely in the JVM.

Uses pointer jumping: each self-join doubles the distance covered towards the root, so a thread of depth d takes
about log2(d) joins, and each path stays a fixed-size row until it is selected. The same ancestor tables, longest
jump first, then expand the selected paths into messages. Message text is joined in only for that last step.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    length,
    lit,
    posexplode,
    row_number,
    sort_array,
    struct,
    when,
)

from wattloom.llm.chat_template import BEGIN, TURN_END, escape, turn_header
from wattloom.runtime import Store, intermediates, materialize

_MESSAGE_KEY = ["tree_id", "message_id"]


def _deduplicate_messages(messages: DataFrame) -> DataFrame:
    score = col("score").cast("double")
    content = struct(
        when(F.abs(score) < math.inf, score).otherwise(0.0).alias("score"),
        "parent_id",
        coalesce("role", lit("")).alias("role"),
        coalesce("text", lit("")).alias("text"),
    )
    valid_messages = messages.select(*_MESSAGE_KEY, content.alias("content")).dropna()
    return (
        valid_messages.groupBy(_MESSAGE_KEY)
        .agg(F.max("content").alias("best"))
        .select(*_MESSAGE_KEY, "best.*")
    )


def _build_ancestor_tables(messages: DataFrame, store: Store) -> list[DataFrame]:
    """Build one ancestor table per pointer-jumping level.

    Table k holds ``n_turns`` and the ``total`` score for the path of up to 2**k messages ending at each message.
    ``above`` is the next ancestor, or null once the path has reached its root.
    """
    initial_cols = (
        col("parent_id").alias("above"),
        lit(1).cast("long").alias("n_turns"),
        col("score").alias("total"),
    )
    ancestor_tables = [messages.select(*_MESSAGE_KEY, *initial_cols)]
    prev_unresolved = math.inf
    # Each iteration resolves at least one path while any can still reach a root. The remaining paths lead into cycles.
    while (
        0
        < (n_unresolved := ancestor_tables[-1].where("above IS NOT NULL").count())
        < prev_unresolved
    ):
        paths = ancestor_tables[-1]
        prev_unresolved = n_unresolved
        ancestor_paths = paths.toDF(
            "tree_id", "above", "beyond", "upper_turns", "upper_total"
        )
        joined = paths.where("above IS NOT NULL").join(
            ancestor_paths, ["tree_id", "above"], "left"
        )
        extended_paths = joined.selectExpr(
            *_MESSAGE_KEY,
            "beyond",
            "n_turns + coalesce(upper_turns, 0)",
            "total + coalesce(upper_total, 0)",
        )
        ancestor_tables.append(
            store(paths.where("above IS NULL").union(extended_paths))
        )
    return ancestor_tables


def _select_top_branches(
    messages: DataFrame, paths: DataFrame, branches: int
) -> DataFrame:
    """Select the top ``branches`` root-to-leaf paths of each tree.

    Spark applies the per-tree limit within each task before the shuffle, so a tree can have any number of leaves.
    """
    parents = messages.select(
        "tree_id", col("parent_id").alias("message_id")
    ).distinct()
    leaves = paths.where("above IS NULL").join(parents, _MESSAGE_KEY, "left_anti")
    scored = leaves.selectExpr(
        "tree_id", "message_id AS leaf_id", "n_turns", "total / n_turns AS score"
    )
    rank_window = Window.partitionBy("tree_id").orderBy(
        desc("score"), desc("n_turns"), "leaf_id"
    )
    return scored.withColumn("branch", row_number().over(rank_window)).where(
        col("branch") <= branches
    )


def _expand_path_messages(
    top_paths: DataFrame, ancestor_tables: list[DataFrame]
) -> DataFrame:
    """Expand each selected path into one row per message, with that message's ``height`` above the leaf."""
    path_messages = top_paths.withColumns(
        {"message_id": col("leaf_id"), "height": lit(0).cast("long")}
    )
    for level, ancestors in reversed(list(enumerate(ancestor_tables[:-1]))):
        self_and_ancestor = posexplode(array("message_id", "above")).alias(
            "jumped", "reached"
        )
        joined = path_messages.join(
            ancestors.select(*_MESSAGE_KEY, "above").where("above IS NOT NULL"),
            _MESSAGE_KEY,
            "left",
        )
        path_messages = (
            joined.select(*top_paths.columns, "height", self_and_ancestor)
            .where("reached IS NOT NULL")
            .selectExpr(
                *top_paths.columns,
                "reached AS message_id",
                f"height + jumped * {2**level}L AS height",
            )
        )
    return path_messages


def _format_conversations(
    turns: DataFrame, path_key: list[str], trained_role: str
) -> DataFrame:
    turn_parts = turns.withColumns(
        {"header": turn_header(col("role")), "body": escape(col("text"))}
    )
    formatted_turn = concat("header", "body", lit(TURN_END))
    turn_end = len(BEGIN) + F.sum(length(formatted_turn)).over(
        Window.partitionBy(path_key).orderBy(desc("height"))
    )
    start = (turn_end - len(TURN_END) - length("body")).cast("int")
    loss_span = when(
        col("role") == trained_role,
        struct(start.alias("start"), length("body").alias("length")),
    )
    sorted_turns = sort_array(
        collect_list(struct("height", formatted_turn.alias("written"))), asc=False
    )["written"]
    return (
        turn_parts.withColumn("span", loss_span)
        .groupBy(path_key)
        .agg(
            *(F.max(name).alias(name) for name in ("branch", "n_turns", "score")),
            concat(lit(BEGIN), array_join(sorted_turns, "")).alias("formatted"),
            sort_array(collect_list("span")).alias("loss_spans"),
        )
    )


def format_best_branches(
    messages: DataFrame, branches: int = 1, trained_role: str = "assistant"
) -> DataFrame:
    """Format the top ``branches`` root-to-leaf paths of each tree, one conversation per path.

    ``messages`` has ``tree_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``; other columns are
    ignored. Paths are ranked by mean score, then length (both descending), then leaf id. Returns ``tree_id``,
    ``leaf_id``, ``branch`` (the 1-based rank), ``n_turns``, ``score``, ``formatted`` (see ``chat_template``) and
    ``loss_spans``: the 0-based ``start`` and the ``length``, in code points, of each text from ``trained_role``.

    A null role or text becomes an empty string, and a null or non-finite score becomes 0. A message with a null or
    missing parent is a root. Rows with a null tree or message id are dropped, as are messages whose ancestors form
    a cycle. Rows are deduplicated on both ids, keeping the highest score. Empty input returns no rows.
    """
    with intermediates(messages.sparkSession, "reply-trees") as store:
        deduplicated = store(_deduplicate_messages(messages))
        ancestor_tables = _build_ancestor_tables(deduplicated, store)
        path_messages = _expand_path_messages(
            _select_top_branches(deduplicated, ancestor_tables[-1], branches),
            ancestor_tables,
        )
        turns = path_messages.join(
            deduplicated.select(*_MESSAGE_KEY, "role", "text"), _MESSAGE_KEY
        )
        return materialize(
            _format_conversations(turns, ["tree_id", "leaf_id"], trained_role),
            "conversations",
        )
