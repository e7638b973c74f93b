"""Test that near-duplicate connected components match an all-pairs comparison, regardless of tile size."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from salesmart.llm.group_links import link_within_groups
from salesmart.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from salesmart.llm.odd_sketch import (
    Sketcher,
    estimate_similarity,
    hamming_distances,
    stack_sketches,
)
from tests.comparing import linked_groups, collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_dataframe,
    random_words,
    random_sentence,
)


def shingles(text, width):
    words = tuple((text or "").encode().lower().split())
    return {
        words[start : start + width] for start in range(max(len(words) - width + 1, 1))
    } - {()}


def compare_all_pairs(texts, width):
    shingle_sets = [shingles(text, width) for text in texts]
    pairs = combinations(
        [doc_id for doc_id, shingle_set in enumerate(shingle_sets) if shingle_set], 2
    )
    edges = [
        (a, b)
        for a, b in pairs
        if 100 * len(shingle_sets[a] & shingle_sets[b])
        >= 80 * len(shingle_sets[a] | shingle_sets[b])
    ]
    groups = linked_groups(
        [(n, edge) for edge in edges for n in edge]
        + [(n, None) for n in range(len(shingle_sets))]
    )
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), min(group), doc_id == min(group))
        for group in groups
        for doc_id in group
    )


def make_near_duplicate_clusters():
    """Build a cluster near the similarity threshold, a chain, texts sharing a passage, and exactly 80% similar pairs."""
    rng = random.Random(5)
    base_words = random_words(1, 120)
    chain_words = random_words(2, 400)

    def make_variant(n_edits):
        positions = rng.sample(range(len(base_words)), n_edits)
        return " ".join(
            f"new{rng.randrange(2)}" if n in positions else word
            for n, word in enumerate(base_words)
        )

    texts = [make_variant(rng.randint(1, 4)) for _ in range(90)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)]
    texts += [
        f"{random_sentence(3, 70)} {random_sentence(seed, rng.randint(5, 30))}"
        for seed in range(100, 150)
    ]
    texts += [
        random_sentence(seed, n_words)
        for seed in range(200, 220)
        for n_words in (83, 103)
    ]
    texts += [
        random_sentence(seed, n_words)
        for seed in range(300, 310)
        for n_words in (82, 103)
    ]
    texts += [random_sentence(4, 30)] * 20 + [
        random_sentence(4, 30).upper(),
        random_sentence(5, 20_000),
        random_sentence(5, 19_000),
    ]
    texts += EDGE_CASE_TEXTS * 2 + ["ÉCOLE", "école"]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(("width", "tile_documents"), [(4, 6), (5, 1000)])
def test_components_match_all_pairs_comparison(spark, width, tile_documents):
    texts = make_near_duplicate_clusters()
    result_df = find_near_duplicates(
        make_dataframe(spark, list(enumerate(texts))),
        width,
        tile_documents=tile_documents,
    )
    assert collect_tuples(result_df) == compare_all_pairs(texts, width)


def test_finds_sparse_components_in_groups_spanning_multiple_slices(spark):
    """Most nodes connect to their hub only transitively or through another slice, so no edge can be skipped."""
    rng = random.Random(1)
    pairs = [
        (u, v)
        for start in range(0, 3600, 12)
        for u, v in combinations(range(start, start + 12), 2)
    ]
    edges = {pair for pair in pairs if rng.random() < 0.2}

    def make_matcher(payloads):
        nodes = [int(payload) for payload in payloads]
        return lambda i, candidates: candidates[
            [tuple(sorted((nodes[i], nodes[j]))) in edges for j in candidates]
        ]

    rows = [(node // 12, node, 1, 0, b"%d" % node) for node in range(3600)]
    members_df = make_dataframe(
        spark,
        rows,
        "group long, node long, weight long, centrality long, payload binary",
    )
    actual = collect_tuples(
        link_within_groups(
            members_df, make_matcher, tile_weight=6
        ).components_of_disjoint_groups()
    )
    expected = linked_groups(
        [(node, edge) for edge in edges for node in edge]
        + [(row[1], None) for row in rows]
    )
    assert sorted(map(sorted, linked_groups(actual))) == sorted(map(sorted, expected))


def test_keeps_one_row_per_cluster_with_null_or_duplicate_ids(spark):
    duplicate_text, unique_text, null_id_text = (
        random_sentence(seed, 50) for seed in range(3)
    )
    rows = [
        (7, duplicate_text),
        (7, duplicate_text),
        (9, duplicate_text),
        (None, duplicate_text),
        (9, unique_text),
        (None, null_id_text),
        (1, None),
        (2, None),
    ]
    deduplicated_df = drop_near_duplicates(
        make_dataframe(spark, rows, clashing="_key key kept node")
    )
    assert deduplicated_df.columns == ["doc_id", "text", "_key", "key", "kept", "node"]
    assert Counter(collect_tuples(deduplicated_df, "doc_id", "text")) == Counter(
        [(7, duplicate_text), *rows[4:]]
    )


def test_handles_empty_input(spark):
    assert find_near_duplicates(make_dataframe(spark, [])).isEmpty()


@pytest.mark.parametrize(("similarity", "most_error"), [(0.8, 0.035), (0.95, 0.018)])
def test_odd_sketches_estimate_high_similarity_accurately_without_false_negatives(
    similarity, most_error
):
    sketcher = Sketcher(0.8)
    rng = np.random.default_rng(1)
    estimates = []
    for _ in range(500):
        union = rng.integers(0, 1 << 64, 400, np.uint64)
        n_exclusive = round(200 * (1 - similarity))
        bands, sketches = zip(
            sketcher.summarise(union[n_exclusive:]),
            sketcher.summarise(union[:-n_exclusive]),
            strict=True,
        )
        stacked = stack_sketches(sketches)
        distance = int(hamming_distances(stacked[0], stacked[1:])[0])
        assert (bands[0] == bands[1]).any() and distance <= sketcher.max_distance
        estimates.append(estimate_similarity(distance))
    assert np.mean(estimates) == pytest.approx(similarity, abs=0.005)
    assert np.std(estimates) < most_error
