"""Tests for sequence packing against sequential best-fit decreasing, and for token IDs against whole-text tokenization."""

import struct
import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from hearthmark.llm import jobs, packing
from hearthmark.llm.packing import (
    assemble_sequences,
    tokenize_and_chunk,
    assign_sequences,
    plan_slots,
)
from hearthmark.llm.vocabularies import vocabulary_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_sorted_rows, read_input_table


def reference_best_fit_loads(lengths: list[int], capacity: int) -> list[int]:
    loads = []
    for length in sorted(lengths, reverse=True):
        candidates = [load for load in loads if load + length <= capacity]
        loads.append(
            length + (loads.pop(loads.index(max(candidates))) if candidates else 0)
        )
    return sorted(loads)


def get_sequence_loads(placements) -> list[int]:
    """Return the sorted token counts of all sequences, asserting that offsets and sequence IDs are contiguous."""
    loads = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == loads[sequence_id]
        loads[sequence_id] += length
    assert list(loads) == list(range(len(loads)))
    return sorted(loads.values())


def reference_chunks(rows, tokenizer_file: str, capacity: int):
    tokenizer = Tokenizer.from_file(vocabulary_path(tokenizer_file))
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            chunk_ids = ids[start : start + capacity]
            yield doc_id, chunk_index, start, len(chunk_ids), struct.pack(
                f"<{len(chunk_ids)}I", *chunk_ids
            )


@given(st.dictionaries(st.integers(1, 30), st.integers(1, 25)))
def test_plan_matches_best_fit_decreasing(histogram):
    placements, placed_counts = [], Counter()
    for slots in plan_slots(histogram, 30):
        assert slots.first_rank == placed_counts[slots.length]
        placed_counts[slots.length] = slots.end_rank
        for sequence_index, slot_index in (
            divmod(n, slots.per_sequence)
            for n in range(slots.end_rank - slots.first_rank)
        ):
            placements.append(
                (
                    slots.first_sequence + sequence_index,
                    slots.first_offset + slot_index * slots.length,
                    slots.length,
                )
            )
    assert placed_counts == histogram and get_sequence_loads(
        placements
    ) == reference_best_fit_loads(list(placed_counts.elements()), 30)


def test_plan_size_is_bounded_for_trillions_of_chunks():
    assert (
        len(
            list(
                plan_slots(
                    {length: 10**12 // length + length for length in range(1, 4097)},
                    4096,
                )
            )
        )
        < 50_000
    )


@pytest.mark.parametrize("name", [jobs.PACKING_TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_edge_case_chunks_match_reference_tokenizer(spark, monkeypatch, name):
    monkeypatch.setattr(packing, "REMEMBERED_WORDS", 5)
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        "X <|endoftext|> \u0301y T\u0308",
        "a\x7f \x7f b",
        generate_text(1, 9000),
    ]
    rows = [*enumerate(texts), (None, "a"), (3, "x")]
    chunks_df = tokenize_and_chunk(
        with_conflicting_columns(make_documents_df(spark, rows)),
        vocabulary_path(name),
        1,
        64,
    )
    assert to_sorted_rows(chunks_df) == to_sorted_rows(reference_chunks(rows, name, 64))


def test_handles_skewed_lengths_ties_and_conflicting_columns(spark, nothing_is_small):
    length_expr = "if(id % 3 = 0, 7, id * id % 31 + 1) AS length"
    chunks_df = with_conflicting_columns(
        spark.range(900).selectExpr(
            "nullif(id % 5, 0) AS doc_id", "0 AS piece", length_expr
        )
    )
    assigned_df = assign_sequences(chunks_df.withColumn("offset", lit("old")), 32)
    assert to_sorted_rows(assigned_df.drop("sequence_id", "offset")) == to_sorted_rows(
        chunks_df
    )
    placements = assigned_df.select("sequence_id", "offset", "length").collect()
    assert get_sequence_loads(placements) == reference_best_fit_loads(
        [placement.length for placement in placements], 32
    )
    assert assign_sequences(chunks_df.limit(0)).collect() == []
    with pytest.raises(ValueError):
        assign_sequences(chunks_df, 20)


def test_assembled_sequences_contain_each_chunk_at_its_offset(spark):
    rows = [(n, generate_text(n, n)) for n in range(40)]
    assigned_df = assign_sequences(
        tokenize_and_chunk(
            make_documents_df(spark, rows),
            vocabulary_path(jobs.PACKING_TOKENIZER_FILE),
            1,
            50,
        ),
        50,
    )
    actual = [
        (
            chunk.doc_id,
            chunk.piece,
            50 * chunk.piece,
            chunk.length,
            row.ids[4 * chunk.offset :][: 4 * chunk.length],
        )
        for row in assemble_sequences(assigned_df).collect()
        for chunk in row.pieces
    ]
    assert to_sorted_rows(actual) == to_sorted_rows(
        reference_chunks(rows, jobs.PACKING_TOKENIZER_FILE, 50)
    )


def test_pack_documents_matches_reference(spark, data_dir):
    packed_df = jobs.pack_documents(spark, data_dir)
    rows = [
        (doc["doc_id"], doc["text"]) for doc in read_input_table(data_dir, "documents")
    ]
    expected = [
        (*chunk[:4], zlib.crc32(chunk[4]))
        for chunk in reference_chunks(rows, jobs.PACKING_TOKENIZER_FILE, 4096)
    ]
    assert to_sorted_rows(packed_df.drop("sequence_id", "offset")) == to_sorted_rows(
        expected
    )
    loads = get_sequence_loads(
        packed_df.select("sequence_id", "offset", "length").collect()
    )
    assert (
        loads == reference_best_fit_loads([chunk[3] for chunk in expected], 4096)
        and len(loads) <= sum(loads) // 4096 + 2
    )
