"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hearthmark.llm import jobs, jobs_sql
from hearthmark.llm.near_duplicates import (
    SimilaritySettings,
    drop_near_duplicates,
    cluster_documents,
)
from hearthmark.llm.prefix_tree import OrderedSet, PrefixTree
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_matches_sql, to_sorted_rows

# Variants of one large base set, each differing from it in a few tokens and having up to three unique tokens.
VARIANTS_STRATEGY = st.lists(
    st.tuples(st.sets(st.integers(0, 200), max_size=25), st.integers(0, 3)),
    min_size=1,
    max_size=12,
)


def brute_force_clusters(
    texts: list[str | None], shingle_size: int, threshold: Fraction
) -> list[tuple]:
    doc_words = [split_words((text or "").encode().lower().decode()) for text in texts]
    shingle_sets = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(1, len(words) - shingle_size + 1))
            if words
        }
        for words in doc_words
    ]
    adjacency = [
        [
            j
            for j, b in enumerate(shingle_sets)
            if a
            and i != j
            and (overlap := len(a & b)) >= threshold * (len(a) + len(b) - overlap)
        ]
        for i, a in enumerate(shingle_sets)
    ]
    labels = list(range(len(shingle_sets)))
    while (
        new_labels := [
            min([labels[i], *(labels[j] for j in neighbors)])
            for i, neighbors in enumerate(adjacency)
        ]
    ) != labels:
        labels = new_labels
    return [
        (i, len(shingle_sets[i]), labels[i], len(adjacency[i]))
        for i in range(len(shingle_sets))
    ]


@settings(deadline=None)
@given(
    VARIANTS_STRATEGY,
    VARIANTS_STRATEGY,
    st.sampled_from([Fraction(9, 10), Fraction(19, 20), Fraction(1)]),
)
def test_prefix_tree_search_matches_brute_force(indexed, probes, threshold):
    def build_sets(variants) -> list[OrderedSet]:
        token_lists = [sorted(set(range(150)) ^ changes) for changes, _ in variants]
        return [
            OrderedSet(len(tokens) + num_unique, np.array(tokens))
            for tokens, (_, num_unique) in zip(token_lists, variants)
        ]

    def is_similar(a: OrderedSet, b: OrderedSet) -> bool:
        overlap = len(np.intersect1d(a.tokens, b.tokens))
        return overlap >= threshold * (a.size + b.size - overlap)

    indexed, probes = build_sets(indexed), build_sets(probes)
    actual = sorted(
        (set_id, probe_id)
        for set_id, matches in PrefixTree(indexed).search(probes, threshold)
        for probe_id in matches
    )
    assert actual == [
        (i, j)
        for i, a in enumerate(indexed)
        for j, b in enumerate(probes)
        if is_similar(a, b)
    ]


@pytest.mark.parametrize(
    "resemblance",
    [SimilaritySettings(4, 0.85, tree_tokens=4096), SimilaritySettings(1, 0.5)],
)
def test_matches_brute_force_on_clusters_chains_and_boilerplate(
    spark, nothing_is_small, resemblance
):
    rng = random.Random(3)
    base_words = generate_text(1, 120).split()
    chain_words = generate_text(2, 400).split()
    footer = generate_text(3, 60)

    def make_near_duplicate() -> str:
        dropped_indices = rng.sample(range(len(base_words)), rng.randint(0, 4))
        return " ".join(
            word for i, word in enumerate(base_words) if i not in dropped_indices
        )

    texts = [
        *(make_near_duplicate() for _ in range(90)),
        *(" ".join(chain_words[i : i + 100]) for i in range(0, 300, 6)),
        *(f"{generate_text(seed, seed % 30)} {footer}" for seed in range(100, 160)),
        *EDGE_CASE_TEXTS * 2,
        *(
            "A b",
            "a\nB",
            "b a",
            "É",
            "é",
            generate_text(4, 30_000),
            generate_text(4, 29_000),
        ),
    ]
    rng.shuffle(texts)
    expected = brute_force_clusters(texts, resemblance.shingle_words, resemblance.share)
    assert to_sorted_rows(
        cluster_documents(make_documents_df(spark, enumerate(texts)), resemblance)
    ) == to_sorted_rows(expected)


def test_similarity_threshold_is_inclusive(spark):
    texts = [
        " ".join(f"{prefix}{n}" for n in range(size))
        for prefix, size in [("a", 20), ("a", 17), ("b", 100), ("b", 84)]
    ]
    clusters_df = cluster_documents(
        make_documents_df(spark, enumerate(texts)), SimilaritySettings(1, 0.85)
    )
    assert to_sorted_rows(clusters_df) == [
        (0, 20, 0, 1),
        (1, 17, 0, 1),
        (2, 100, 2, 0),
        (3, 84, 3, 0),
    ]


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    a, b, c = (generate_text(seed, 200) for seed in range(3))
    expected = [(2, f"{a} more"), (2, b), (None, c), (7, None), (8, None), (9, " ")]
    docs_df = with_conflicting_columns(
        make_documents_df(
            spark, [(None, a), (5, a), (5, a), (2, b), (None, c), (9, " "), *expected]
        )
    )
    assert to_sorted_rows(drop_near_duplicates(docs_df)) == to_sorted_rows(
        (*row, *CONFLICTING_COLUMN_NAMES) for row in expected
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        cluster_documents(make_documents_df(spark, [])).collect()
        == drop_near_duplicates(make_documents_df(spark, [])).collect()
        == []
    )


def test_group_near_duplicates_matches_sql(spark, small_data_dir):
    result_df = jobs.group_near_duplicates(spark, small_data_dir)
    assert any(
        row[-1]
        for row in assert_matches_sql(
            result_df, small_data_dir, jobs_sql.NEAR_DUPLICATE_COMPONENTS
        )
    )
