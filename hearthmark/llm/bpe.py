"""Byte-level byte-pair encoding (BPE) and decoding, using a segment tree to select each merge.

Text is pre-tokenized into pieces by the vocabulary's split pattern. Within a piece, the adjacent pair with the lowest
rank is merged (leftmost on ties) until no ranked pair remains. The root of the tree holds that pair and each merge
takes three point updates, so a piece of n bytes costs O(n log n) instead of the O(n^2) of rescanning.

Encoding and decoding are row-wise column expressions with no shuffle, so null ids, duplicate rows, other columns and
empty tables pass through unchanged.
"""

import struct
from collections.abc import Mapping

import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import coalesce, lit

from hearthmark.llm.vocabularies import (
    ID_BYTES,
    ID_TYPE,
    MAX_CACHED_PIECE_LENGTH,
    REMEMBERED_WORDS,
    SPLIT_PATTERN,
    read_ranks,
)
from hearthmark.llm.workers import (
    split_bytes,
    flatten_bytes,
    cache_per_worker,
    apply_per_batch,
)

# Tree entries pack the rank into the high bits and the position into the low bits, so the minimum entry is the
# leftmost pair with the lowest rank.
POSITION_BITS = 32
POSITION_MASK = (1 << POSITION_BITS) - 1
NO_PAIR = 1 << 64


def merge_piece(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Apply BPE merges to a non-empty piece and return its token ids."""
    if piece in ranks:
        return [ranks[piece]]
    size, get_rank = len(piece), ranks.get
    # The current tokens form a doubly linked list, indexed by the position of each token's first byte.
    next_pos = list(range(1, size + 2))
    prev_pos = list(range(-1, size))
    tree = [NO_PAIR] * (2 * size)
    for position in range(size - 1):
        if (rank := get_rank(piece[position : position + 2])) is not None:
            tree[size + position] = rank << POSITION_BITS | position
    for node in range(size - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])

    def update_tree(position: int, rank: int | None) -> None:
        node = size + position
        min_entry = NO_PAIR if rank is None else rank << POSITION_BITS | position
        while node and tree[node] != min_entry:
            tree[node] = min_entry
            if tree[node ^ 1] < min_entry:
                min_entry = tree[node ^ 1]
            node >>= 1

    while tree[1] != NO_PAIR:
        left = tree[1] & POSITION_MASK
        right = next_pos[left]
        end = next_pos[left] = next_pos[right]
        prev_pos[end] = left
        update_tree(right, None)
        if left:
            update_tree(prev_pos[left], get_rank(piece[prev_pos[left] : end]))
        update_tree(left, get_rank(piece[left : next_pos[end]]) if end < size else None)

    ids, position = [], 0
    while position < size:
        ids.append(ranks[piece[position : next_pos[position]]])
        position = next_pos[position]
    return ids


class _PieceIdCache(dict):
    """Bounded cache from piece to packed token ids, computed on a cache miss."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self.ranks = ranks

    def __missing__(self, piece: str) -> bytes:
        ids = merge_piece(piece.encode(), self.ranks)
        packed_ids = struct.pack(f"<{len(ids)}I", *ids)
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        if len(piece) <= MAX_CACHED_PIECE_LENGTH:
            self[piece] = packed_ids
        return packed_ids


def _tokens_by_id(ranks: Mapping[bytes, int]) -> pa.Array:
    id_to_token = {rank: token for token, rank in ranks.items()}
    return pa.array(
        map(id_to_token.get, range(max(id_to_token) + 1)), pa.large_binary()
    )


class BytePairCodec:
    """BPE encoder and decoder that uses the ranks in a ``.tiktoken`` file. There are no special tokens."""

    def __init__(
        self, spark: SparkSession, ranks_path: str, pattern: str = SPLIT_PATTERN
    ):
        ranks = read_ranks(ranks_path)
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(f"{ranks_path} must rank all 256 single bytes.")
        self._pattern = regex.compile(pattern)
        self._piece_ids = cache_per_worker(spark, _PieceIdCache, ranks)
        self._tokens = cache_per_worker(spark, _tokens_by_id, ranks)

    def encode(self, text: Column | str) -> Column:
        """Encode text of any length as packed token ids. Null or empty text produces no ids."""
        pattern = self._pattern
        get_piece_cache = self._piece_ids

        def encode_batch(texts: pa.Array) -> list[bytes]:
            encode_piece = get_piece_cache().__getitem__
            return [
                b"".join(
                    map(encode_piece, pattern.findall(text or "", concurrent=False))
                )
                for text in texts.to_pylist()
            ]

        return apply_per_batch(encode_batch, "binary", text)

    def decode(self, ids: Column | str) -> Column:
        """Decode packed token ids to bytes. Null is treated as empty, and an out-of-vocabulary id raises an error."""
        get_vocabulary = self._tokens

        def decode_batch(packed_ids: pa.Array) -> pa.Array:
            data, offsets = flatten_bytes(packed_ids)
            tokens = get_vocabulary().take(data.view(ID_TYPE))
            if tokens.null_count or (offsets % ID_BYTES).any():
                raise ValueError("The value does not hold ids of this vocabulary.")
            decoded, token_offsets = flatten_bytes(tokens)
            return split_bytes(decoded, token_offsets[offsets // ID_BYTES])

        return apply_per_batch(decode_batch, "binary", coalesce(ids, lit(b"")))
