"""Tests that byte-pair encoding matches tiktoken and that decoding round-trips exactly."""

import hashlib
import struct

import pytest
import tiktoken
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from hearthmark.llm import bpe, jobs
from hearthmark.llm.vocabularies import SPLIT_PATTERN, read_ranks, vocabulary_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_sorted_rows, read_input_table


@pytest.fixture(scope="module")
def packed():
    ranks = read_ranks(vocabulary_path(jobs.ENCODING_RANKS_FILE))
    encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: b"".join(
        struct.pack("<I", token) for token in encoding.encode_ordinary(text or "")
    )


@pytest.fixture(scope="module")
def codec(spark):
    return bpe.BytePairCodec(spark, vocabulary_path(jobs.ENCODING_RANKS_FILE))


def reference_bpe_merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    parts = [bytes([byte]) for byte in piece]
    while pairs := [
        (ranks[a + b], i)
        for i, (a, b) in enumerate(zip(parts, parts[1:]))
        if a + b in ranks
    ]:
        i = min(pairs)[1]
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return [ranks[part] for part in parts]


@given(
    st.text("ab", min_size=6, max_size=70),
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
)
def test_merge_piece_merges_leftmost_lowest_rank_pair(piece, tokens):
    ranks = {token.encode(): rank for rank, token in enumerate([*tokens, "a", "b"])}
    assert bpe.merge_piece(piece.encode(), ranks) == reference_bpe_merge(
        piece.encode(), ranks
    )


def test_edge_case_texts_match_tiktoken_and_round_trip(spark, codec, packed):
    multi_script_text = "".join(f"a{chr(code_point)}1 " for code_point in range(0x800))
    texts = [
        *EDGE_CASE_TEXTS,
        multi_script_text,
        "<|endoftext|>  we'll  \n\n  x",
        generate_text(1, 30_000),
        "twice",
        "twice",
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [(None, text) for text in texts])
    ).withColumn("ids", codec.encode("text"))
    expected = [(text, packed(text), (text or "").encode()) for text in texts]
    assert to_sorted_rows(
        docs_df.select("text", "ids", codec.decode("ids"))
    ) == to_sorted_rows(expected)
    assert docs_df.limit(0).select(codec.decode("ids")).collect() == []


@pytest.mark.parametrize("ids", [struct.pack("<I", 50_256), b"abc"])
def test_decode_raises_on_invalid_token_ids(spark, codec, ids):
    with pytest.raises(Exception, match="out of bounds|ValueError"):
        spark.range(1).select(codec.decode(lit(ids))).collect()


def test_piece_cache_is_cleared_when_full(monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED_WORDS", 2)
    cache = bpe._PieceIdCache({b"a": 0, b"b": 1})
    assert [len(cache[piece]) for piece in ("a", "ab", "aba", "a")] == [
        4,
        8,
        12,
        4,
    ] and len(cache) == 2


def test_encode_documents_returns_token_counts_and_digests(
    spark, small_data_dir, packed
):
    def build_expected_row(doc: dict) -> tuple:
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (packed(doc["text"]), doc["text"].encode())
        )
        return doc["doc_id"], len(packed(doc["text"])) // 4, *digests

    assert to_sorted_rows(
        jobs.encode_documents(spark, small_data_dir)
    ) == to_sorted_rows(
        map(build_expected_row, read_input_table(small_data_dir, "documents"))
    )
