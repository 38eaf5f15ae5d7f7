"""Tests for line and passage deduplication against a sequential pure-Python reference implementation."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from hearthmark.llm import jobs
from hearthmark.llm.repeats import RepeatRules, drop_repeats, find_repeats
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import get_physical_plan, to_sorted_rows, read_input_table

LINE = generate_text(1, 8)
OTHER = generate_text(2, 8)


def split_units(text: str | None, rules: RepeatRules) -> list[tuple[str, ...]]:
    units = re.split(
        r"\n" if rules.unit == "line" else r"\n[\x20\x09-\x0d]*\n", (text or "").lower()
    )
    return [tuple(split_words(unit)) for unit in units]


def reference_deduplicated_words(
    texts: list[str | None], rules: RepeatRules
) -> list[list[str]]:
    seen_units = set()
    seen_ngrams = set()
    results = []
    ngram_size = rules.passage_words
    unit_counts = Counter(unit for text in texts for unit in split_units(text, rules))
    for text in texts:
        lowercase_words, removed_positions, pos = (
            split_words((text or "").lower()),
            set(),
            0,
        )
        for unit in split_units(text, rules):
            if unit in seen_units and unit_counts[unit] >= 2 ** (
                rules.least_unit_words - len(unit)
            ):
                removed_positions.update(range(pos, pos + len(unit)))
            seen_units.add(unit)
            pos += len(unit)
        duplicate_starts = set()
        for pos in range(len(lowercase_words) - ngram_size + 1 if ngram_size else 0):
            ngram = " ".join(lowercase_words[pos : pos + ngram_size])
            (
                duplicate_starts.add(pos)
                if ngram in seen_ngrams
                else seen_ngrams.add(ngram)
            )
        removed_positions.update(
            pos + offset
            for pos in duplicate_starts
            if pos + 1 in duplicate_starts
            for offset in range(ngram_size + 1)
        )
        results.append(
            [
                word
                for pos, word in enumerate(split_words(text))
                if pos not in removed_positions
            ]
        )
    return results


def assert_matches_sequential_dedup(result_df, texts, rules):
    rows = result_df.orderBy("doc_id").collect()
    assert [split_words(row.text) for row in rows] == reference_deduplicated_words(
        texts, rules
    )
    for row, text in zip(rows, texts):
        for start, end in reversed(row.removed):
            text = text[:start] + text[end:]
        assert text == row.text and bool(row.removed) == bool(
            row.n_repeated_units or row.n_passage_words
        )


@pytest.mark.parametrize(
    "rules",
    [RepeatRules(), RepeatRules("paragraph", 1, None), RepeatRules("line", 2, 6)],
)
def test_matches_reference_on_corpus_with_shared_fragments(
    spark, many_partitions, rules
):
    rng = random.Random(5)
    shared_fragments = [
        f"語 {generate_text(seed, rng.choice([1, 4, 9, 30, 70]))}" for seed in range(40)
    ]

    def generate_fragment() -> str:
        fragment = (
            rng.choice(shared_fragments)
            if rng.random() < 0.6
            else generate_text(rng.getrandbits(30), 12)
        )
        return rng.choice([str, str.upper])(fragment) + rng.choice(
            [" ", "\n", "\n", "\r\n \n", "\t"]
        )

    texts = [
        *EDGE_CASE_TEXTS,
        *(
            "".join(generate_fragment() for _ in range(rng.randint(1, 8)))
            for _ in range(150)
        ),
        generate_text(99, 60_000),
    ]
    texts += [f"new {texts[-1]}", "la " * 200]
    assert_matches_sequential_dedup(
        find_repeats(make_documents_df(spark, enumerate(texts)), rules), texts, rules
    )


def test_cleans_up_whitespace_and_removes_passages_within_lines(spark):
    passage_50_words = generate_text(3, 50)
    passage_51_words = generate_text(4, 51)
    cases = {
        f"{LINE}\n{passage_50_words} 1 {passage_51_words}": f"{LINE}\n{passage_50_words} 1 {passage_51_words}",
        f"a\n{LINE}\n\nb": "a\n\nb",
        f"{LINE.upper()}\nb\n": "b\n",
        f"a\n{LINE.replace(' ', '  ')}\n": "a\n",
        f" {LINE}\n": "",
        f"é {passage_51_words} z {passage_50_words} 2": f"é z {passage_50_words} 2",
    }
    result_df = find_repeats(make_documents_df(spark, enumerate(cases)))
    assert [row.text for row in sorted(result_df.collect())] == list(cases.values())
    assert "ReusedExchange" in get_physical_plan(result_df)


def test_removes_frequent_short_lines_and_keeps_infrequent_ones(spark, many_partitions):
    bodies = [
        generate_text(seed, 8) + ("\nThank you." if seed < 3 else "")
        for seed in range(16)
    ]
    docs_df = make_documents_df(
        spark, enumerate(f"Home\n{body}\nAll rights reserved." for body in bodies)
    )
    first_text = f"Home\n{bodies[0]}\nAll rights reserved."
    assert [row.text for row in sorted(find_repeats(docs_df).collect())] == [
        first_text,
        *bodies[1:],
    ]
    strict_df = drop_repeats(docs_df, RepeatRules(least_unit_words=1))
    assert [row.text for row in sorted(strict_df.collect())] == [
        first_text,
        *(generate_text(seed, 8) for seed in range(1, 16)),
    ]


def test_keeps_first_occurrence_by_rank_and_handles_edge_case_rows(spark):
    rows = [
        (None, LINE),
        (2, f"{LINE}\ntwo"),
        (1, f"{LINE}\none"),
        (3, OTHER),
        (3, OTHER),
        (4, None),
        (5, ""),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows).withColumn("n_chars", lit(0))
    )
    expected = [
        (2, f"{LINE}\ntwo", len(LINE) + 4),
        (1, "one", 3),
        (3, OTHER, len(OTHER)),
        (4, None, None),
        (5, "", 0),
    ]
    assert to_sorted_rows(drop_repeats(docs_df, rank=-col("doc_id"))) == to_sorted_rows(
        (*row, *CONFLICTING_COLUMN_NAMES) for row in expected
    )
    assert (
        drop_repeats(docs_df.limit(0)).collect()
        == find_repeats(docs_df.limit(0)).collect()
        == []
    )


def test_remove_repeated_text_matches_reference(spark, small_data_dir):
    texts = [
        doc["text"]
        for doc in sorted(
            read_input_table(small_data_dir, "documents"), key=lambda doc: doc["doc_id"]
        )
    ]
    assert_matches_sequential_dedup(
        jobs.remove_repeated_text(spark, small_data_dir), texts, RepeatRules()
    )
