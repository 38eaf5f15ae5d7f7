"""Pack documents into training sequences with best-fit decreasing (Ding et al., 2024), planned on a length histogram.

Best fit is sequential, but pieces of equal length are interchangeable. It therefore runs on the histogram of piece
lengths, whose size is bounded by the sequence length regardless of corpus size. The plan allocates slot ranges to each
length, and pieces are assigned to slots by joining on their rank within that length.
"""

import os
import struct
from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    posexplode_outer,
    sequence,
    sort_array,
    substring,
    transform,
    when,
)
from tokenizers import Tokenizer

from hearthmark.llm.tables import null_to_empty
from hearthmark.llm.vocabularies import (
    ID_BYTES,
    ID_TYPE,
    MAX_CACHED_PIECE_LENGTH,
    REMEMBERED_WORDS,
    token_count,
)
from hearthmark.llm.workers import (
    split_bytes,
    flatten_bytes,
    cache_per_worker,
    apply_per_batch,
)
from hearthmark.operators.ordered import sum_before, with_running
from hearthmark.sources.tables import create_small_df
from hearthmark.sources.workspace import materialize_as_parquet

DEFAULT_SEQUENCE_LENGTH = 4096

# If this text gets the same ids whole as word by word, the tokenizer drops whitespace and encodes words independently.
WORD_SPLIT_PROBE_TEXT = (
    "  It's 12 words,\tor\n\nso:  3 4\r\n(new york) e.g., é 語\x0b.\x0c! end... "
)

# Tokenizer call overhead exceeds the cost of encoding a word, so uncached words are batched with a rare separator.
WORDS_PER_CALL = 128
SEPARATOR = "\x7f"


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split before whitespace and between a letter and a period or comma. Return the words and per-text offsets."""
    data, offsets = flatten_bytes(texts)
    is_boundary = np.append((data == ord(" ")) | (data == ord("\n")), True)
    is_punctuation = (data == ord(".")) | (data == ord(","))
    is_boundary[1:-1] |= (
        is_punctuation[1:] & (data[:-1] >= ord("a")) & (data[:-1] <= ord("z"))
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return split_bytes(data, boundaries), boundaries.searchsorted(offsets)


class _Encoder:
    """Encodes texts as packed token ids, caching the ids of each distinct word if the tokenizer allows it."""

    def __init__(self, tokenizer_json: str):
        # Spark gives a task one core, and the tokenizer would start a thread for every core of the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known: dict[bytes, bytes] = {}
        self.separator = self._ids(SEPARATOR)
        words, _ = _split_words(pa.array([WORD_SPLIT_PROBE_TEXT]))
        word_ids = np.concatenate(
            [self._ids(word.decode()) for word in words.to_pylist()]
        )
        drops_spaces = len(self._ids(f" {SEPARATOR}  ")) == len(self.separator) == 1
        self.by_word = drops_spaces and np.array_equal(
            self._ids(WORD_SPLIT_PROBE_TEXT), word_ids
        )

    def _ids(self, text: str) -> np.ndarray:
        return np.array(
            self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            ID_TYPE,
        )

    def _packed_words(self, words: list[bytes]) -> Iterator[bytes]:
        for batch in (
            words[offset : offset + WORDS_PER_CALL]
            for offset in range(0, len(words), WORDS_PER_CALL)
        ):
            ids = self._ids(f" {SEPARATOR} ".encode().join(batch).decode())
            boundaries, packed = (
                np.flatnonzero(ids == self.separator) * ID_BYTES
            ).tolist(), ids.tobytes()
            if len(boundaries) == len(batch) - 1:
                yield from [
                    packed[start + ID_BYTES : end]
                    for start, end in pairwise([-ID_BYTES, *boundaries, None])
                ]
            else:
                yield from [self._ids(word.decode()).tobytes() for word in batch]

    def _word_ids(self, words: list[bytes]) -> list[bytes]:
        word_ids = list(map(self.known.get, words))
        cache_misses = [i for i, ids in enumerate(word_ids) if ids is None]
        if len(self.known) + len(cache_misses) > REMEMBERED_WORDS:
            self.known = {
                word: ids for word, ids in zip(words, word_ids) if ids is not None
            }
        for i, ids in zip(
            cache_misses, self._packed_words([words[i] for i in cache_misses])
        ):
            word_ids[i] = ids
            if len(words[i]) <= MAX_CACHED_PIECE_LENGTH:
                self.known[words[i]] = ids
        return word_ids

    def __call__(self, texts: pa.Array) -> pa.Array | list[bytes]:
        if not self.by_word:
            return [self._ids(text).tobytes() for text in texts.to_pylist()]
        words, text_offsets = _split_words(texts)
        encoded = words.dictionary_encode()
        word_ids = pa.array(
            self._word_ids(encoded.dictionary.to_numpy(zero_copy_only=False).tolist()),
            pa.large_binary(),
        )
        data, offsets = flatten_bytes(word_ids.take(encoded.indices))
        return split_bytes(data, offsets[text_offsets])


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    capacity: int = DEFAULT_SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenize each full text, append ``eos_id``, and split into pieces of ``capacity`` tokens plus any remainder.

    Returns ``doc_id``, the zero-based ``piece`` index, the piece's ``start`` and ``length`` in tokens, and its packed
    ``ids``. A null or empty text yields one piece containing only ``eos_id``. Each row is a separate document, even if
    it is a duplicate or has a null id. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    get_encoder = cache_per_worker(
        docs.sparkSession, _Encoder, Path(tokenizer_path).read_text(encoding="utf-8")
    )
    ids = concat(
        apply_per_batch(lambda texts: get_encoder()(texts), "binary", null_to_empty()),
        lit(struct.pack("<I", eos_id)),
    )
    starts = sequence(
        lit(0).cast("long"), token_count("ids") - 1, lit(capacity).cast("long")
    )
    # posexplode_outer stops Spark from adding an empty-array filter, which would tokenize every text a second time.
    exploded_df = docs.select("doc_id", ids.alias("ids")).select(
        "*", posexplode_outer(starts).alias("piece", "start")
    )
    piece_ids = substring(
        "ids", (col("start") * ID_BYTES + 1).cast("int"), capacity * ID_BYTES
    )
    return exploded_df.select(
        "doc_id",
        "piece",
        "start",
        token_count(piece_ids).alias("length"),
        piece_ids.alias("ids"),
    )


class SlotRange(NamedTuple):
    """Slots for the pieces of one ``length`` with ranks from ``first_rank`` (inclusive) to ``end_rank`` (exclusive).

    The pieces fill consecutive sequences, ``per_sequence`` in each, placed contiguously from ``first_offset``.
    """

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def plan_slots(histogram: Mapping[int, int], capacity: int) -> Iterator[SlotRange]:
    """Run best-fit decreasing bin packing, given ``histogram[length]`` pieces of each length.

    Sequences with the same layout are tracked as one group. Each length adds at most two groups, and a group's free
    space at least halves whenever it is filled, so there are O(capacity · log capacity) slot ranges for any counts.
    """
    groups: list[tuple[int, int, int]] = []
    num_opened = 0
    for length, count in sorted(histogram.items(), reverse=True):
        num_placed = 0
        while num_placed < count:
            if (best_fit_index := bisect_left(groups, (length,))) < len(groups):
                free_space, first_sequence, group_size = groups.pop(best_fit_index)
            else:
                free_space = capacity
                first_sequence = num_opened
                group_size = max(1, (count - num_placed) // (capacity // length))
                num_opened += group_size
            # The best-fit sequence remains the best fit until it cannot hold another piece of this length.
            per_sequence = min(free_space // length, count - num_placed)
            num_filled = min(group_size, (count - num_placed) // per_sequence)
            yield SlotRange(
                length,
                num_placed,
                num_placed + num_filled * per_sequence,
                first_sequence,
                per_sequence,
                capacity - free_space,
            )
            num_placed += num_filled * per_sequence
            insort(
                groups, (free_space - per_sequence * length, first_sequence, num_filled)
            )
            if num_filled < group_size:
                insort(
                    groups,
                    (free_space, first_sequence + num_filled, group_size - num_filled),
                )


def assign_sequences(
    pieces_df: DataFrame, capacity: int = DEFAULT_SEQUENCE_LENGTH
) -> DataFrame:
    """Add or replace ``sequence_id`` and ``offset`` on rows with ``doc_id``, ``piece`` and ``length``.

    Sequence ids and offsets start at 0 and leave no gaps. Pieces of equal length are assigned slots in order of
    ``doc_id`` (nulls first) and ``piece``; tied rows still get distinct slots. Ranking uses only lengths and ids and is
    range-partitioned, so a skewed length is spread across tasks. Raises ValueError for lengths outside 1 to ``capacity``.
    """
    indexed_df = materialize_as_parquet(
        pieces_df.select(
            monotonically_increasing_id().alias("row_id"), F.struct("*").alias("row")
        )
    )
    keys_df = indexed_df.select(
        "row_id",
        "row.doc_id",
        "row.piece",
        col("row.length").cast("long").alias("length"),
    )
    length_counts_df = keys_df.groupBy(
        when(col("length").between(1, capacity), col("length"))
    ).count()
    if None in (histogram := dict(length_counts_df.collect())):
        raise ValueError(f"Every piece must have 1 to {capacity} tokens.")

    schema = ", ".join(f"{name} LONG" for name in SlotRange._fields)
    plan_df = broadcast(
        create_small_df(pieces_df.sparkSession, plan_slots(histogram, capacity), schema)
    )
    ranked_df = with_running(
        keys_df, ["length"], ["doc_id", "piece", "row_id"], rank=sum_before(lit(1))
    )
    slots_df = ranked_df.join(plan_df, "length").filter(
        "first_rank <= rank AND rank < end_rank"
    )
    assignments_df = slots_df.selectExpr(
        "row_id",
        "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
        "first_offset + (rank - first_rank) % per_sequence * length AS offset",
    )
    row = col("row").dropFields("sequence_id", "offset")
    return (
        indexed_df.withColumn("row", row)
        .join(assignments_df, "row_id")
        .select("row.*", "sequence_id", "offset")
    )


def assemble_sequences(assigned_df: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its packed ``ids`` and the ``pieces`` that define attention boundaries."""
    pieces = sort_array(
        collect_list(F.struct("offset", "length", "doc_id", "piece", "ids"))
    )
    return assigned_df.groupBy("sequence_id").agg(
        aggregate(pieces["ids"], lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        transform(pieces, lambda piece: piece.dropFields("ids")).alias("pieces"),
    )
