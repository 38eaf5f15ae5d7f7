"""Corpus-wide deduplication of lines, paragraphs and long passages.

Units are normalised to lower-case words, hashed, and grouped by digest across the corpus. The first occurrence of each
is kept and the rest are removed. A passage pasted into the middle of a line would not match any whole line, so long
sliding windows of words are also treated as units.

Documents are range-partitioned into blocks by rank, so only block ids need to be shuffled to find first occurrences.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, octet_length, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from hearthmark.llm.ranges import KeyRanges
from hearthmark.llm.tables import null_to_empty, with_text
from hearthmark.llm.tally import DigestCounts, block_count, map_blocks_with_counts
from hearthmark.llm.words import Words, rolling_reduce
from hearthmark.llm.workers import slices

RESULT_SCHEMA = "text STRING, removed ARRAY<STRUCT<start: LONG, end: LONG>>, n_repeated_units LONG, n_passage_words LONG"
ORDER_COLUMNS = ("unranked", "rank", "text_hash")


@dataclass(frozen=True)
class RepeatRules:
    """Configuration for which duplicate text is removed.

    ``unit`` is either a line or a paragraph delimited by blank lines. Short units can repeat by chance, so a unit that
    is k words shorter than ``least_unit_words`` is kept if it occurs fewer than 2**k times in the corpus; a value of 1
    disables this exemption. A duplicate passage is a run of more than ``passage_words`` words, ignoring line breaks, in
    which every window of that length has occurred before; None disables passage deduplication.
    """

    unit: Literal["line", "paragraph"] = "line"
    least_unit_words: int = 5
    passage_words: int | None = 50

    def __post_init__(self):
        if self.unit not in ("line", "paragraph"):
            raise ValueError("A unit is a 'line' or a 'paragraph'.")


class _Units(NamedTuple):
    """Units of a text batch, as word indices. ``digests`` holds two 64-bit halves per unit, then one hash per window."""

    starts: np.ndarray
    ends: np.ndarray
    windows: np.ndarray
    digests: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, rules: RepeatRules) -> "_Units":
        words = Words.of(pc.utf8_lower(texts))
        hashes = words.hashes()
        line_breaks = np.searchsorted(
            words.starts, np.flatnonzero(words.data == ord("\n"))
        )
        boundaries = np.union1d(
            words.firsts,
            (
                line_breaks
                if rules.unit == "line"
                else line_breaks[1:][np.diff(line_breaks) == 0]
            ),
        )
        starts, ends = boundaries[:-1], boundaries[1:]
        spans = zip(starts.tolist(), ends.tolist())
        unit_digests = b"".join(
            xxhash.xxh3_128_digest(hashes[start:end]) for start, end in spans
        )
        if not (window_size := rules.passage_words):
            return cls(starts, ends, starts[:0], np.frombuffer(unit_digests, "<u8"))
        words_left = np.repeat(words.firsts[1:], np.diff(words.firsts)) - np.arange(
            len(hashes)
        )
        windows = np.flatnonzero(words_left >= window_size)
        return cls(
            starts,
            ends,
            windows,
            np.append(
                np.frombuffer(unit_digests, "<u8"),
                rolling_reduce(hashes, window_size)[windows],
            ),
        )


def _coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of which of ``size`` words fall within a range. No two ranges may share a start or share an end."""
    deltas = np.zeros(size + 1, np.int32)
    deltas[starts] += 1
    deltas[ends] -= 1
    return np.cumsum(deltas[:-1]) > 0


def _remove_words(
    raw: bytes, starts: np.ndarray, ends: np.ndarray, drop_mask: np.ndarray
) -> tuple[str, list[tuple[int, int]]]:
    """Remove the words selected by ``drop_mask`` and return the remaining text and the removed code point ranges.

    ``starts`` and ``ends`` are byte offsets of the words. Of the two separators around a removed run, the one with more
    line breaks is kept; at either end of the text, the outer one is kept.
    """
    boundaries = [0]
    for run_start, run_end in (
        np.flatnonzero(np.diff(drop_mask, prepend=False, append=False))
        .reshape(-1, 2)
        .tolist()
    ):
        left = (ends[run_start - 1] if run_start else 0, starts[run_start])
        right = (
            ends[run_end - 1],
            starts[run_end] if run_end < len(starts) else len(raw),
        )
        drop_left = run_end == len(starts) or (
            run_start and raw.count(b"\n", *right) > raw.count(b"\n", *left)
        )
        boundaries += [
            left[0] if drop_left else left[1],
            right[0] if drop_left and run_start else right[1],
        ]
    parts = [
        raw[start:end].decode(errors="replace")
        for start, end in pairwise([*boundaries, len(raw)])
    ]
    offsets = np.cumsum([len(part) for part in parts]).tolist()
    return "".join(parts[::2]), list(zip(offsets[::2], offsets[1::2]))


def _deduplicate_texts(
    texts: pa.Array, units: _Units, digest_counts: DigestCounts, rules: RepeatRules
) -> Iterator[tuple]:
    # A removal needs two matching digests (both halves of a unit, or adjacent windows), so one collision is harmless.
    half_seen, window_seen = np.split(
        digest_counts.seen_before, [2 * len(units.starts)]
    )
    log2_counts = digest_counts.magnitude[: len(half_seen)].reshape(-1, 2).min(axis=1)
    meets_threshold = log2_counts >= rules.least_unit_words - (
        units.ends - units.starts
    )
    is_duplicate = half_seen[::2] & half_seen[1::2] & meets_threshold
    duplicate_windows = units.windows[window_seen]
    passage_starts = duplicate_windows[:-1][np.diff(duplicate_windows) == 1]
    words = Words.of(texts)
    in_passage = _coverage_mask(
        passage_starts,
        passage_starts + (rules.passage_words or 0) + 1,
        len(words.starts),
    )
    drop_mask = in_passage | _coverage_mask(
        units.starts[is_duplicate], units.ends[is_duplicate], len(words.starts)
    )
    n_units = np.diff(
        np.searchsorted(units.starts[is_duplicate], words.firsts)
    ).tolist()
    n_passage_words = np.diff(
        np.searchsorted(np.flatnonzero(in_passage), words.firsts)
    ).tolist()
    for i, counts in enumerate(zip(n_units, n_passage_words)):
        text, removed = None, []
        if any(counts):
            word_slice, (start, end) = (
                slice(*words.firsts[i : i + 2]),
                words.text_offsets[i : i + 2],
            )
            raw = words.data[start:end].tobytes()
            text, removed = _remove_words(
                raw,
                words.starts[word_slice] - start,
                words.ends[word_slice] - start,
                drop_mask[word_slice],
            )
        yield text, removed, *counts


def _with_dedup_result(
    docs: DataFrame, rules: RepeatRules, rank: Column | str
) -> DataFrame:
    """Return each document as a ``row`` struct with a ``result`` struct, whose text is null if nothing was removed."""
    rank = col(rank) if isinstance(rank, str) else rank
    rows = docs.select(
        rank.isNull().alias("unranked"),
        coalesce(rank.cast("long"), lit(0)).alias("rank"),
        xxhash64(null_to_empty()).alias("text_hash"),
        struct("*").withField("text", col("text").cast("string")).alias("row"),
    )
    text_bytes = octet_length("row.text")
    result_type = StructType.fromDDL(RESULT_SCHEMA)
    blocks = KeyRanges.of(
        rows,
        list(map(col, ORDER_COLUMNS)),
        text_bytes,
        lambda total: block_count(docs.sparkSession, total),
    )

    def get_text_batches(block: pa.Table) -> list[pa.Array]:
        return list(slices(pc.struct_field(block["row"], "text").fill_null("")))

    def compute_digests(block: pa.Table) -> np.ndarray:
        return np.concatenate(
            [_Units.of(texts, rules).digests for texts in get_text_batches(block)]
        )

    def deduplicate_block(
        block: pa.Table, lookup_counts: Callable[[np.ndarray], DigestCounts]
    ) -> pa.Table:
        block = block.sort_by([(name, "ascending") for name in ORDER_COLUMNS])
        batches = [
            (texts, _Units.of(texts, rules)) for texts in get_text_batches(block)
        ]
        digests = [units.digests for _, units in batches]
        ends = np.cumsum(list(map(len, digests)))
        batch_counts = map(
            DigestCounts,
            *(
                np.split(field, ends)
                for field in lookup_counts(np.concatenate(digests))
            ),
        )
        results = [
            result
            for batch, counts in zip(batches, batch_counts)
            for result in _deduplicate_texts(*batch, counts, rules)
        ]
        return pa.table(
            {
                "row": block["row"],
                "result": pa.array(results, to_arrow_type(result_type)),
            }
        )

    schema = StructType().add(rows.schema["row"]).add("result", result_type)
    return map_blocks_with_counts(
        rows.withColumn("block", blocks.number),
        blocks.count,
        compute_digests,
        deduplicate_block,
        schema,
    )


def find_repeats(
    docs: DataFrame, rules: RepeatRules = RepeatRules(), rank: Column | str = "doc_id"
) -> DataFrame:
    """Return each row's ``doc_id``, deduplicated ``text``, and the ranges ``removed`` from the original text.

    ``n_repeated_units`` and ``n_passage_words`` count the removals by cause. The occurrence kept is the first one in
    the document with the lowest ``rank`` (an integer or timestamp), so a periodic text is reduced to one period. Null
    ranks sort last, and ties are broken by a hash of the text. Among duplicate rows, one keeps its text. Null and empty
    texts are unchanged, there is no length limit, other columns are ignored, and empty input gives empty output.
    """
    ranked = docs.select(
        "doc_id", "text", (col(rank) if isinstance(rank, str) else rank).alias("rank")
    )
    deduped = _with_dedup_result(ranked, rules, "rank")
    text = coalesce("result.text", "row.text").alias("text")
    return deduped.select(
        "row.doc_id",
        text,
        "result.removed",
        "result.n_repeated_units",
        "result.n_passage_words",
    )


def drop_repeats(
    docs: DataFrame, rules: RepeatRules = RepeatRules(), rank: Column | str = "doc_id"
) -> DataFrame:
    """Deduplicate text as in :func:`find_repeats`, keeping all columns and dropping documents that become empty."""
    deduped = _with_dedup_result(docs, rules, rank).where(
        ~col("result.text").eqNullSafe("")
    )
    rows = deduped.select(
        col("row").withField("text", coalesce("result.text", "row.text")).alias("row")
    )
    return with_text(rows.select("row.*"), col("text"))
