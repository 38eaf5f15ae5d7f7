"""Corpus-wide digest counts and first-occurrence flags for blocks of documents.

There is a digest for nearly every word, so one row per digest would shuffle many times the size of the corpus. Instead,
each block pre-aggregates its digests and sends them to hash buckets as packed arrays. Each bucket sums the counts from
all blocks and responds with one byte per digest, in request order. The texts are shuffled only once, into blocks. Even
a digest found in a third of all documents costs just one entry per block, so hot keys cannot skew a bucket.
"""

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from hearthmark.llm.workers import split_bytes, flatten_bytes
from hearthmark.sources.tables import shuffle_partition_count

MIN_BLOCK_BYTES = 8 << 20
BLOCKS_PER_BUCKET = 2

# The high bits of a 64-bit digest select its bucket, and these low bytes identify it among the few million there.
# About one digest in 400,000 collides, so callers must either tolerate overcounting or check two digests.
SHUFFLED_DIGEST_BYTES = 5
SHUFFLED_DIGEST_BITS = 8 * SHUFFLED_DIGEST_BYTES
MAX_SHUFFLED_COUNT = 0xFFFF


class DigestCounts(NamedTuple):
    """For each digest in a block, floor(log2) of its corpus-wide count and whether it has been seen before.

    A digest has been seen before if it occurs in a lower-numbered block or earlier in the same block.
    """

    magnitude: np.ndarray
    seen_before: np.ndarray


def block_count(spark: SparkSession, total_bytes: int) -> int:
    """Return the block count for ``total_bytes`` of text. Block size grows with the corpus to keep packed arrays long."""
    return max(
        shuffle_partition_count(spark),
        total_bytes // max(MIN_BLOCK_BYTES, 10 * math.isqrt(total_bytes)),
    )


def _find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(values))


def _build_count_requests(
    block_id: int, digests: np.ndarray, num_buckets: int
) -> pa.Table:
    digests = np.sort(digests)
    starts, counts = _find_runs(digests)
    distinct = digests[starts].astype("<u8", copy=False)
    bucket_ids = (
        distinct >> SHUFFLED_DIGEST_BITS
    ) * num_buckets >> 64 - SHUFFLED_DIGEST_BITS
    bucket_starts, _ = _find_runs(bucket_ids)
    offsets = np.append(bucket_starts, len(distinct))
    return pa.table(
        {
            "bucket": bucket_ids[bucket_starts].astype(np.int32),
            "block": np.full(len(bucket_starts), block_id, np.int32),
            "digests": split_bytes(
                distinct.view(np.uint8).reshape(-1, 8)[:, :SHUFFLED_DIGEST_BYTES],
                offsets * SHUFFLED_DIGEST_BYTES,
            ),
            "counts": split_bytes(
                np.minimum(counts, MAX_SHUFFLED_COUNT).astype("<u2"), offsets * 2
            ),
        }
    )


def _build_count_responses(questions: pa.Table) -> pa.Table:
    counts, offsets = flatten_bytes(questions["counts"].combine_chunks())
    counts, offsets = counts.view("<u2"), offsets // 2
    digests = np.zeros(len(counts), "<u8")
    packed_digests = flatten_bytes(questions["digests"].combine_chunks())[0]
    digests.view(np.uint8).reshape(-1, 8)[:, :SHUFFLED_DIGEST_BYTES] = (
        packed_digests.reshape(-1, SHUFFLED_DIGEST_BYTES)
    )
    order = np.argsort(digests)
    starts, lengths = _find_runs(digests[order])
    block_ids = np.repeat(questions["block"].to_numpy(), np.diff(offsets))[order]
    log2_counts = np.log2(
        np.add.reduceat(counts[order], starts, dtype=np.int64)
    ).astype(np.uint8)
    seen_in_earlier_block = block_ids > np.repeat(
        np.minimum.reduceat(block_ids, starts), lengths
    )
    responses = np.empty(len(order), np.uint8)
    responses[order] = np.repeat(log2_counts, lengths) << 1 | seen_in_earlier_block
    return questions.select(["block", "bucket"]).append_column(
        "answers", split_bytes(responses, offsets)
    )


def _decode_counts(digests: np.ndarray, responses: pa.Table) -> DigestCounts:
    order = np.argsort(digests)
    starts, lengths = _find_runs(digests[order])
    encoded = np.empty(len(order), np.uint8)
    seen_in_block = order > np.repeat(np.minimum.reduceat(order, starts), lengths)
    encoded[order] = (
        np.repeat(
            flatten_bytes(responses.sort_by("bucket")["answers"].combine_chunks())[0],
            lengths,
        )
        | seen_in_block
    )
    return DigestCounts(encoded >> 1, (encoded & 1).view(bool))


def map_blocks_with_counts(
    df: DataFrame,
    num_blocks: int,
    compute_digests: Callable[[pa.Table], np.ndarray],
    process_block: Callable[[pa.Table, Callable[[np.ndarray], DigestCounts]], pa.Table],
    schema,
) -> DataFrame:
    """Apply ``process_block`` to each block of ``df``, whose integer ``block`` column must be in ``[0, num_blocks)``.

    ``process_block`` receives the block's rows and a lookup function that returns :class:`DigestCounts`. The lookup
    must be called with exactly the digests that ``compute_digests`` returns for those rows, in any order.
    """
    num_buckets = num_blocks // BLOCKS_PER_BUCKET + 1

    def build_requests(block: pa.Table) -> pa.Table:
        return _build_count_requests(
            block["block"][0].as_py(), compute_digests(block), num_buckets
        )

    def process_with_counts(block: pa.Table, responses: pa.Table) -> pa.Table:
        return process_block(block, lambda digests: _decode_counts(digests, responses))

    requests = df.groupBy("block").applyInArrow(
        build_requests, "bucket INT, block INT, digests BINARY, counts BINARY"
    )
    responses = requests.groupBy("bucket").applyInArrow(
        _build_count_responses, "block INT, bucket INT, answers BINARY"
    )
    return (
        df.groupBy("block")
        .cogroup(responses.groupBy("block"))
        .applyInArrow(process_with_counts, schema)
    )
