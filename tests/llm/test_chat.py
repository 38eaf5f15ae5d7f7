"""Tests for chat template formatting. All conversations are synthetic."""

import itertools
from collections import Counter

import pytest
from pyspark.sql.functions import col, spark_partition_id

from hearthmark.llm.chat import ChatTemplate, expand_replies
from hearthmark.llm.tables import TABLE_SCHEMAS
from hearthmark.sources.tables import create_small_df
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import get_physical_plan, to_sorted_rows

TEMPLATE = ChatTemplate()
SHORT_TEMPLATE = ChatTemplate("<a", "<b", "<c", reserved=(), escape="\\")


def make_conversations_df(spark, rows):
    return with_conflicting_columns(
        create_small_df(spark, rows, TABLE_SCHEMAS["conversations"]).repartition(3)
    )


def test_each_reply_yields_one_example_with_all_prior_turns(spark):
    turns = [
        ("system", "be brief"),
        ("user", "hi"),
        ("assistant", "héllo 🙂"),
        ("assistant", "yes?"),
        ("user", "bye"),
    ]
    turns_df = make_conversations_df(
        spark, [(1, 10 * i, *turn) for i, turn in enumerate(turns)]
    )
    texts = list(itertools.accumulate(f"<a{role}<b{text}<c" for role, text in turns))
    examples = (
        expand_replies(turns_df, SHORT_TEMPLATE, keep_tails=True)
        .orderBy("n_turns")
        .collect()
    )
    actual = [
        (row.n_turns, row.text, row.text[row.loss_start : row.loss_end], row.is_whole)
        for row in examples
    ]
    assert actual == [
        (3, texts[2], "héllo 🙂", False),
        (4, texts[3], "yes?", False),
        (5, texts[4], "", True),
    ]
    assert (
        expand_replies(turns_df, SHORT_TEMPLATE).orderBy("n_turns").collect()
        == examples[:2]
    )


@pytest.mark.parametrize("template", [TEMPLATE, SHORT_TEMPLATE])
def test_escaping_prevents_control_string_injection_and_round_trips(spark, template):
    fragments = [
        *template.control_strings,
        template.escape,
        "<",
        "\n",
        template.turn_end[1:],
    ]
    texts = [
        *map("".join, itertools.product(fragments, repeat=3)),
        *filter(None, EDGE_CASE_TEXTS),
    ]
    rows = [
        (n, i, role, text)
        for n, text in enumerate(texts)
        for i, role in enumerate([text, "assistant"])
    ]
    examples_df = expand_replies(make_conversations_df(spark, rows), template)
    parsed_rows = examples_df.select(
        "conv_id", "text", template.turns_of(col("text")), template.trained_text()
    ).collect()
    assert len(parsed_rows) == len(texts)
    for conv_id, formatted_text, parsed_turns, trained_text in parsed_rows:
        text = texts[conv_id]
        assert (
            list(map(tuple, parsed_turns)) == [(text, text), ("assistant", text)]
            and trained_text == text
        )
        assert list(map(formatted_text.count, template.control_strings)) == [
            2,
            2,
            2,
        ] + [0] * len(template.reserved)


def test_handles_nulls_ties_and_duplicate_rows(spark):
    rows = [
        (None, "user", "last"),
        (1, "user", "b"),
        (1, "user", "a"),
        (0, None, None),
        *[(2, "assistant", None)] * 2,
    ]
    examples_df = expand_replies(
        make_conversations_df(spark, [(None, *row) for row in rows]), keep_tails=True
    )
    loss_masks_df = examples_df.selectExpr(
        "conv_id", "n_turns", "loss_end - loss_start"
    )
    assert to_sorted_rows(loss_masks_df) == [(None, 4, 0), (None, 5, 0), (None, 6, 0)]
    all_turns = (
        examples_df.filter("is_whole").select(TEMPLATE.turns_of(col("text"))).first()[0]
    )
    assert list(map(tuple, all_turns)) == [
        ("", ""),
        ("user", "a"),
        ("user", "b"),
        *[("assistant", "")] * 2,
        ("user", "last"),
    ]


@pytest.mark.parametrize("conv_id, length", [(None, 2048), (7, 2049)])
def test_long_conversation_is_distributed_across_partitions(
    spark, many_partitions, conv_id, length
):
    turns = [(i, "assistant" if i % 2 else "user", str(i)) for i in range(length)]
    texts = list(itertools.accumulate(f"<a{role}<b{text}<c" for _, role, text in turns))
    examples_df = expand_replies(
        make_conversations_df(spark, [(conv_id, *turn) for turn in turns]),
        SHORT_TEMPLATE,
        keep_tails=True,
    )
    rows = examples_df.withColumn("task", spark_partition_id()).collect()
    actual = sorted(
        (row.n_turns, row.text, row.text[row.loss_start : row.loss_end], row.is_whole)
        for row in rows
    )
    expected_replies = [
        (i + 1, texts[i], str(i), i == length - 1) for i in range(1, length, 2)
    ]
    assert actual == expected_replies + [(length, texts[-1], "", True)] * (length % 2)
    assert max(Counter(row.task for row in rows).values()) < len(rows) / 3


def test_uses_one_shuffle_and_no_python_udfs_and_handles_empty_input(spark):
    turns_df = spark.range(9).selectExpr(
        "id % 2 AS conv_id", "id AS turn", "'assistant' AS role", "'hi' AS text"
    )
    plan = get_physical_plan(expand_replies(turns_df))
    assert (
        plan.count("Exchange") == 1
        and "Python" not in plan
        and expand_replies(make_conversations_df(spark, [])).collect() == []
    )


@pytest.mark.parametrize(
    "changes",
    [{"escape": "<"}, {"turn_end": "\n"}, {"turn_end": "##"}, {"reserved": ("x<|im",)}],
)
def test_rejects_templates_vulnerable_to_injection(changes):
    with pytest.raises(ValueError):
        ChatTemplate(**changes)
