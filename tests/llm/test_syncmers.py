"""Tests for closed syncmer selection, fingerprint similarity and shared passage detection."""

import numpy as np
import pytest
from pyspark.sql.functions import lit

from hearthmark.llm.syncmers import ClosedSyncmers, decode_anchors, likeness
from hearthmark.llm.words import rolling_reduce
from hearthmark.sources.tables import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)

SYNCMERS = ClosedSyncmers()


def compute_anchors_by_text(spark, texts, syncmers=SYNCMERS) -> dict:
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [(None, text) for text in texts])
    )
    return {
        text: decode_anchors(fingerprint)
        for text, fingerprint in docs_df.select(
            "text", syncmers.fingerprint("text")
        ).collect()
    }


def compare_fingerprints(spark, pairs, compare_fn) -> list:
    pairs_df = create_small_df(spark, pairs, "left STRING, right STRING")
    return [
        row[0]
        for row in pairs_df.select(
            compare_fn(*map(SYNCMERS.fingerprint, pairs_df.columns))
        ).collect()
    ]


@pytest.mark.parametrize(("k", "s"), [(32, 4), (9, 5), (2, 1)])
def test_anchors_are_kmers_with_min_smer_at_either_end(spark, k, s):
    text = f"{generate_text(1, 80)} 語🙂 {'z' * 50} {generate_text(1, 30)}"
    code_points = np.array(list(map(ord, text)), np.uint64)
    smer_hashes = [
        rolling_reduce(code_points[pos : pos + s], s)[0]
        for pos in range(len(text) - s + 1)
    ]
    expected_positions = [
        pos
        for pos in range(len(text) - k + 1)
        if min(smer_hashes[pos : pos + k - s + 1])
        in (smer_hashes[pos], smer_hashes[pos + k - s])
    ]
    anchors = compute_anchors_by_text(spark, [text], ClosedSyncmers(k, s))[text]
    assert (
        anchors["position"].tolist() == expected_positions
        and np.diff(expected_positions).max() <= k - s
    )
    kmer_hash_pairs = {
        (text[pos : pos + k], anchor_hash) for anchor_hash, pos in anchors.tolist()
    }
    assert (
        len(kmer_hash_pairs) == len(dict(kmer_hash_pairs)) == len(set(anchors["hash"]))
    )


def test_handles_edge_case_texts(spark):
    long_text = generate_text(2, 50_000)
    anchors = compute_anchors_by_text(spark, [*EDGE_CASE_TEXTS, long_text, long_text])
    assert [len(anchors[text]) for text in (None, "", "x")] == [0, 0, 1]
    assert anchors[long_text]["position"][-1] > len(long_text) - 2 * SYNCMERS.k
    assert len(anchors[long_text]) / len(long_text) == pytest.approx(2 / 29, rel=0.05)
    assert (
        make_documents_df(spark, []).select(SYNCMERS.fingerprint("text")).collect()
        == []
    )
    assert (
        spark.range(1).select(likeness(lit(None).cast("binary"), lit(b""))).first()[0]
        == 1
    )


def test_similarity_approximates_fraction_of_shared_text(spark):
    a, b, c = (generate_text(seed, 2000) for seed in range(3))
    pairs = [
        (a, a),
        (None, ""),
        ("x", "x"),
        ("x", "y"),
        (a, None),
        (a, b),
        (a + b, b + c),
    ]
    assert compare_fingerprints(spark, pairs, likeness) == [
        1,
        1,
        1,
        0,
        0,
        0,
        pytest.approx(1 / 3, abs=0.03),
    ]


def test_moved_passages_are_located_in_both_texts(spark):
    a, b = generate_text(1, 100), generate_text(2, 60)
    left, right = f"{a}|{generate_text(3, 50)}|{b}", f"語{b}#{generate_text(4, 70)}#{a}"
    (passages,) = compare_fingerprints(spark, [(left, right)], SYNCMERS.shared_passages)
    assert len(passages) == 2
    for (left_start, right_start, length), full_passage in zip(passages, (a, b)):
        assert (
            left[left_start : left_start + length]
            == right[right_start : right_start + length]
            and length > len(full_passage) - 2 * 28
        )
