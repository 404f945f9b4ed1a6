from __future__ import annotations

from itertools import combinations, pairwise
from random import Random

import numpy as np
import pytest

from tests.comparison import assert_same_rows, run_sql
from tests.llm.corpora import (
    generate_prose,
    make_dirty_documents,
    sliding_windows,
    with_edge_case_texts,
    split_words,
)
from wattloom.llm import jaccard_join
from wattloom.llm.components import connected_components
from wattloom.llm.jaccard_join import near_duplicate_groups, find_similar_pairs
from wattloom.llm.prefixes import choose_match_counts
from wattloom.llm.queries import near_duplicates
from wattloom.llm.statements import NEAR_DUPLICATE_GROUPS_SQL
from wattloom.llm.texts import RaggedArray
from wattloom.runtime import intermediates, create_small_dataframe


def make_near_duplicates() -> dict[int, str | None]:
    """Generate clusters of texts by making small edits to earlier ones, so that many pairs lie near any threshold."""
    rng, texts = Random(3), []
    for cluster_id, n_words in enumerate([6, 12, 25, 45, 70, 100, 200]):
        variants = [generate_prose(cluster_id, n_words).split()]
        for _ in range(24):
            words = rng.choice(variants)
            position = rng.choice([0, len(words), rng.randrange(len(words) + 1)])
            inserted = rng.choice([[], ["new"], ["other"]])
            variants.append(
                words[:position] + inserted + words[position + rng.randrange(2) :]
            )
        texts += map(" ".join, variants)
    return with_edge_case_texts(rng.sample(texts, len(texts)))


def brute_force_similar_pairs(
    texts: dict, width: int, threshold_percent: int
) -> tuple[dict, dict]:
    words_by_id = {
        doc_id: split_words(text, lower=True) for doc_id, text in texts.items()
    }
    shingle_sets = {
        doc_id: set(sliding_windows(words, min(width, len(words))) if words else ())
        for doc_id, words in words_by_id.items()
    }
    similar_pairs = {}
    for left_id, right_id in combinations(sorted(shingle_sets), 2):
        intersection_size = len(shingle_sets[left_id] & shingle_sets[right_id])
        union_size = (
            len(shingle_sets[left_id]) + len(shingle_sets[right_id]) - intersection_size
        )
        if (
            intersection_size
            and 100 * intersection_size >= threshold_percent * union_size
        ):
            similar_pairs[left_id, right_id] = intersection_size / union_size
    return shingle_sets, similar_pairs


@pytest.mark.parametrize(
    ("name", "width", "percent"), [("spark", 4, 85), ("unbroadcast", 5, 80)]
)
def test_groups_match_brute_force(request, name, width, percent):
    texts = make_near_duplicates()
    shingle_sets, similar_pairs = brute_force_similar_pairs(texts, width, percent)
    groups = {doc_id: {doc_id} for doc_id in texts}
    for left_id, right_id in similar_pairs:
        groups |= dict.fromkeys(merged := groups[left_id] | groups[right_id], merged)

    actual = near_duplicate_groups(
        make_dirty_documents(request.getfixturevalue(name), texts), width, percent / 100
    )
    assert sorted(actual.collect()) == [
        (doc_id, len(shingle_sets[doc_id]), min(groups[doc_id]))
        for doc_id in sorted(texts)
    ]


def test_pairs_and_membership_match_brute_force(spark):
    texts = make_near_duplicates()
    shingle_sets, similar_pairs = brute_force_similar_pairs(texts, 5, 80)
    canonical_ids = {
        doc_id: (
            min(
                other_id
                for other_id in shingle_sets
                if shingle_sets[other_id] == shingles
            )
            if shingles
            else doc_id
        )
        for doc_id, shingles in shingle_sets.items()
    }
    assert 0.8 in similar_pairs.values()

    actual = find_similar_pairs(make_dirty_documents(spark, texts))
    assert {
        row.doc_id: row.original for row in actual.membership.collect()
    } == canonical_ids
    expected = [
        (*pair, similarity)
        for pair, similarity in similar_pairs.items()
        if all(canonical_ids[doc_id] == doc_id for doc_id in pair)
    ]
    assert sorted(actual.links.collect()) == expected


def test_large_near_duplicate_group_avoids_pair_explosion(spark, monkeypatch):
    words = generate_prose(1, 150).split()
    candidate_counts = []
    original_candidates = jaccard_join._PrefixFilterJoin.candidates
    texts = {
        n: " ".join([*words[: n % 150], f"edit{n}", *words[n % 150 + 1 :]])
        for n in range(1500)
    }

    def candidates_spy(join, matches):
        candidate_counts.append(original_candidates(join, matches).count())
        return original_candidates(join, matches)

    monkeypatch.setattr(jaccard_join._PrefixFilterJoin, "candidates", candidates_spy)
    assert {
        row.component_id
        for row in near_duplicate_groups(make_dirty_documents(spark, texts)).collect()
    } == {0}
    assert sum(candidate_counts) < 5 * len(texts)


def test_prefixes_extend_only_while_cheaper_than_verification():
    rare = np.full(100, 0.02)
    frequent = np.full(100, 20.0)
    expensive_tail = np.repeat([20.0, 1e6], [17, 83])
    candidate_estimates = RaggedArray(
        np.concatenate([rare, frequent, expensive_tail, [50.0]]),
        np.array([0, 100, 200, 300, 301, 301]),
    )
    assert choose_match_counts(
        candidate_estimates, np.array([85, 85, 85, 1, 0])
    ).tolist() == [2, 8, 2, 1, 1]


def test_long_chain_forms_single_connected_component(spark):
    nodes = Random(1).sample(range(-20, 20), 40)
    edges = create_small_dataframe(
        spark, [*map(sorted, pairwise(nodes)), (50, 51)], "low long, high long"
    ).coalesce(1)
    with intermediates(spark, "test") as checkpoint:
        assert dict(connected_components(edges, checkpoint).collect()) == dict.fromkeys(
            range(-19, 20), -20
        ) | {51: 50}


def test_query_matches_reference_sql(spark, sample_folder):
    assert_same_rows(
        near_duplicates(spark, sample_folder),
        run_sql(NEAR_DUPLICATE_GROUPS_SQL, sample_folder),
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(make_dirty_documents(spark, {})).collect() == []
