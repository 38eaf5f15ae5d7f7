"""Typed accessors for JSON stored as VARIANT. A type mismatch returns null and does not affect other values."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_position,
    array_repeat,
    array_size,
    coalesce,
    concat,
    concat_ws,
    flatten,
    lit,
    map_entries,
    map_from_entries,
    regexp_count,
    schema_of_variant,
    struct,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

FIELD_LIST_TYPE = "array<struct<key: string, value: variant>>"

# Number of nesting levels to flatten before paying the cost of computing an upper bound on the depth.
INITIAL_FLATTEN_STEPS = 3

# With this setting, the last value of a duplicate key is kept instead of the object being treated as malformed.
ALLOW_DUPLICATE_KEYS_CONF = {"spark.sql.variant.allowDuplicateKeys": "true"}


def parse_with_sentinel(text: Column) -> Column:
    """Parse ``text`` as the first element of a JSON array, with its hash appended as a sentinel.

    Spark's parsers stop after the first value and ignore trailing content. Finding the sentinel as the second element
    (see :func:`is_complete_json_object`) confirms that the text was exactly one value.
    """
    return try_parse_json(
        concat(lit("["), text, lit(","), xxhash64(text).cast("string"), lit("]"))
    )


def is_complete_json_object(parsed: Column, text: Column) -> Column:
    """Check that ``text`` is exactly one JSON object, given the ``parsed`` result of :func:`parse_with_sentinel`."""
    return try_variant_get(parsed, "$[1]", "bigint").eqNullSafe(
        xxhash64(text)
    ) & text.rlike(r"\A\s*\{")


def get_as_text(value: Column, path: str) -> Column:
    """Return the value at ``path`` cast to string, so that a number and its quoted form give the same result."""
    return try_variant_get(value, path, "string")


def get_string(value: Column, path: str) -> Column:
    """Return the decoded JSON string at ``path``, or null for any other type."""
    is_string = schema_of_variant(try_variant_get(value, path, "variant")) == "STRING"
    return when(is_string, get_as_text(value, path))


def get_string_array(value: Column, path: str) -> Column:
    """Return the JSON array at ``path`` with its elements cast to string."""
    return try_variant_get(value, path, "array<string>")


def get_object_fields(value: Column) -> Column:
    """Return an object's fields as an array of (key, value), or null if ``value`` is not an object."""
    return map_entries(try_variant_get(value, "$", "map<string, variant>"))


def is_object(value: Column) -> Column:
    """Check whether ``value`` is an object. Unlike :func:`get_object_fields`, this does not copy its fields."""
    return try_variant_get(value, "$", "struct<>").isNotNull()


def flatten_fields(value: Column) -> Column:
    """Flatten a nested object into an array of (key, value) with dot-separated keys. Arrays are not flattened.

    SQL expressions cannot recurse, so a fold expands one nesting level per step. The number of opening braces is an
    upper bound on the depth. Counting them requires serializing the value, so it is only done if unexpanded fields
    remain after ``INITIAL_FLATTEN_STEPS`` steps.
    """
    empty_fields = array().cast(FIELD_LIST_TYPE)

    def get_child_fields(field: Column) -> Column:
        def prefix_key(child: Column) -> Column:
            return struct(
                concat_ws(".", field["key"], child["key"]).alias("key"),
                child["value"].alias("value"),
            )

        return transform(get_object_fields(field["value"]), prefix_key)

    def make_state(leaves: Column, level: Column) -> Column:
        return struct(leaves.alias("leaves"), level.alias("level"))

    def flatten_level(state: Column, _: Column) -> Column:
        new_leaves = F.filter(state["level"], lambda field: ~is_object(field["value"]))
        objects = F.filter(state["level"], lambda field: is_object(field["value"]))
        return make_state(
            flatten(array(state["leaves"], new_leaves)),
            flatten(transform(objects, get_child_fields)),
        )

    def flatten_remaining(state: Column) -> Column:
        steps = array_repeat(lit(0), regexp_count(value.cast("string"), lit(r"\{")))
        all_leaves = aggregate(
            steps, state, flatten_level, lambda final_state: final_state["leaves"]
        )
        return when(array_size(state["level"]) > 0, all_leaves).otherwise(
            state["leaves"]
        )

    initial_state = make_state(
        empty_fields, coalesce(get_object_fields(value), empty_fields)
    )
    return aggregate(
        array_repeat(lit(0), INITIAL_FLATTEN_STEPS),
        initial_state,
        flatten_level,
        flatten_remaining,
    )


def isolate_type_mismatches(fields: Column, string_paths: Sequence[str]) -> Column:
    """Move non-string values at ``string_paths`` to '<path>.unfit', so that a later cast cannot hide the mismatch."""

    def rename_if_mismatched(field: Column) -> Column:
        is_mismatch = field["key"].isin(*string_paths) & (
            schema_of_variant(field["value"]) != "STRING"
        )
        return when(
            is_mismatch, field.withField("key", concat(field["key"], lit(".unfit")))
        ).otherwise(field)

    return transform(fields, rename_if_mismatched)


def fields_to_map(fields: Column) -> Column:
    """Convert ``fields`` to a map from path to string, keeping the first field per path and then dropping nulls."""
    paths = fields["key"]
    first_occurrences = F.filter(
        fields, lambda field, index: array_position(paths, field["key"]) == index + 1
    )
    unique_fields = when(array_distinct(paths) == paths, fields).otherwise(
        first_occurrences
    )
    entries = transform(
        unique_fields,
        lambda field: struct(field["key"], field["value"].cast("string").alias("text")),
    )
    return map_from_entries(F.filter(entries, lambda entry: entry["text"].isNotNull()))
