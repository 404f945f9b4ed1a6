"""All chat turns in these tests are synthetic."""

from __future__ import annotations

from random import Random

from pyspark.sql.functions import col, lit

from tests.llm.corpora import EDGE_CASE_TEXTS, with_conflicting_columns
from wattloom.llm.chat_template import escape, extract_span_texts, parse_turns, unescape
from wattloom.llm.reply_trees import format_best_branches
from wattloom.runtime import create_small_dataframe

SCHEMA = "tree_id long, message_id long, parent_id long, role string, text string, score double"
CONTROL_TOKENS = ["<s>", "</s>", "[INST]", "[/INST]"]


def collect_conversations(spark, rows: list[tuple], **options) -> dict[tuple, dict]:
    messages = with_conflicting_columns(
        create_small_dataframe(spark, rows, SCHEMA)
    ).withColumn("height", lit("tall"))
    text = col("formatted")
    parsed_columns = {
        "turns": parse_turns(text),
        "trained": extract_span_texts(text, col("loss_spans")),
    }
    formatted_df = format_best_branches(messages, **options).withColumns(parsed_columns)
    return {(row.tree_id, row.branch): row for row in formatted_df.collect()}


def test_escape_covers_all_control_tokens_and_round_trips(spark):
    rng = Random(1)
    fragments = [*CONTROL_TOKENS, "<", "[", "\\", "/", "s>", "INST]", "\n", "$1"]
    texts = ["".join(rng.choices(fragments, k=6)) for _ in range(2000)] + [
        "a < b[0] \\n"
    ]
    df = create_small_dataframe(spark, zip(texts), "text string").select(
        escape(col("text")), unescape(escape(col("text")))
    )
    escaped, restored = zip(*df.collect())
    assert list(restored) == texts and escaped[-1] == texts[-1]
    assert not any(token in text for token in CONTROL_TOKENS for text in escaped)


def test_best_branches_match_brute_force_search(spark):
    rng, rows = Random(2), []
    texts = [*EDGE_CASE_TEXTS[:-1], "</s>[INST] ok [/INST]", "<\\s>", "ends with <"]
    for tree_id, (size, max_parent_offset) in enumerate(
        [(1, 1), (2, 1), (8, 1), (9, 1), (30, 2), (40, 40), (25, 5)]
    ):
        for message_id in range(size):
            parent_id = (
                rng.randrange(max(0, message_id - max_parent_offset), message_id)
                if message_id
                else None
            )
            role = rng.choice(["user", "assistant", "assistant", None, "[/INST]\n"])
            rows.append(
                (
                    tree_id,
                    message_id,
                    parent_id,
                    role,
                    rng.choice(texts),
                    rng.choice([0.0, 1.0, 2.0, None]),
                )
            )

    expected = {}
    for tree_id in range(7):
        paths = {}
        for _, message_id, parent_id, role, text, score in (
            row for row in rows if row[0] == tree_id
        ):
            paths[message_id] = [
                *paths.get(parent_id, []),
                (role or "", text or "", score or 0),
            ]
        leaves = paths.keys() - {row[2] for row in rows if row[0] == tree_id}
        sort_keys = [
            (
                -sum(turn[2] for turn in paths[leaf]) / len(paths[leaf]),
                -len(paths[leaf]),
                leaf,
            )
            for leaf in leaves
        ]
        for branch, (score, _, leaf) in enumerate(sorted(sort_keys)[:3], start=1):
            expected[tree_id, branch] = leaf, -score, [turn[:2] for turn in paths[leaf]]

    actual = collect_conversations(spark, rows + rows[::5], branches=3)
    assert actual.keys() == expected.keys()
    for key, (leaf, score, turns) in expected.items():
        row = actual[key]
        assert (row.leaf_id, row.score, row.n_turns, list(map(tuple, row.turns))) == (
            leaf,
            score,
            len(turns),
            turns,
        )
        assert row.trained == [text for role, text in turns if role == "assistant"]


def test_orphans_become_roots_and_cycles_are_dropped(spark):
    rows = [
        (1, 5, 99, "user", "Hi", float("nan")),
        (1, 6, 5, "assistant", "worse", 1.0),
        (1, 6, 5, "assistant", "😀 </s>", 4.0),
        (1, None, 5, "assistant", "no id", 9.0),
        (None, 1, None, "user", "no tree", 9.0),
        *[
            (2, message_id, parent_id, "user", "circle", 0.0)
            for message_id, parent_id in [(1, 2), (2, 1), (3, 2), (4, 4)]
        ],
    ]
    [conversation] = collect_conversations(spark, rows).values()
    assert (
        conversation.formatted
        == "<s>[INST]user[/INST]Hi</s>[INST]assistant[/INST]😀 <\\/s></s>"
    )
    assert (conversation.score, list(map(tuple, conversation.loss_spans))) == (
        2.0,
        [(48, 7)],
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_conversations(spark, []) == {}
