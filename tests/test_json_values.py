"""Tests for flattening nested JSON objects."""

import json

from pyspark.sql import functions as F
from pyspark.sql.functions import parse_json, raise_error

from hearthmark.functions.json_values import flatten_fields


def nested(depth: int) -> dict:
    return (
        {"a": nested(depth - 1), "b": depth, "none": {}}
        if depth > 1
        else {"a": [{}], "b": None}
    )


def collect_leaf_paths(spark, values: list) -> list[list[str]]:
    json_df = spark.createDataFrame(
        [(json.dumps(value),) for value in values], "text STRING"
    )
    return [
        paths
        for (paths,) in json_df.select(
            flatten_fields(parse_json("text"))["key"]
        ).collect()
    ]


def test_flatten_fields_returns_leaves_breadth_first_at_any_depth(spark):
    expected = [
        [
            *("a." * n + "b" for n in range(max_level)),
            "a." * max_level + "a",
            "a." * max_level + "b",
        ]
        for max_level in range(7)
    ]
    assert collect_leaf_paths(
        spark, [*map(nested, range(1, 8)), "{", [{"a": 1}], None]
    ) == [*expected, [], [], []]


def test_shallow_object_is_not_serialized_to_count_braces(spark, monkeypatch):
    monkeypatch.setattr(
        F, "regexp_count", lambda text, _: raise_error(text).cast("int")
    )
    assert collect_leaf_paths(spark, [nested(2)]) == [["b", "a.a", "a.b"]]
