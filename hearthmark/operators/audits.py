"""Data quality checks of the web app's tables against the constraints its database would enforce."""

from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_size,
    col,
    count,
    count_if,
    inline,
    length,
    lit,
    lower,
    struct,
    trim,
    when,
)

from hearthmark.functions.text import is_email
from hearthmark.operators.accounts import (
    MAX_LENGTH,
    MIN_USERNAME_LENGTH,
    UNIQUE_COLUMNS,
)

ID_COLUMNS = {
    "app_users": "user_id",
    "city_searches": "search_id",
    "valuation_requests": "request_id",
}
REQUIRED_COLUMNS = {
    "app_users": ("username", "email", "password_hash"),
    "city_searches": ("city", "state_code", "date_searched", "user_id"),
    "valuation_requests": ("address", "date_searched", "user_id"),
}


class Constraint(NamedTuple):
    """A constraint on a single column."""

    table_name: str
    column_name: str
    rule_name: str

    def is_broken(self) -> Column:
        """Return whether a row violates the constraint. A null value violates only 'not_null'."""
        value = col(self.column_name)
        match self.rule_name:
            case "not_null":
                return value.isNull()
            case "max_length":
                return length(value) > MAX_LENGTH[self.column_name]
            case "min_length":
                return length(value) < MIN_USERNAME_LENGTH
            case "email_shape":
                return ~is_email(value)
        raise ValueError(f"Unknown rule {self.rule_name!r}.")

    def label(self) -> str:
        """Return the ``table.column.rule`` label that identifies the constraint in ``broken_rules``."""
        return ".".join(self)


_REQUIRED = [
    (table, column) for table, columns in REQUIRED_COLUMNS.items() for column in columns
]
CONSTRAINTS = (
    *(Constraint(table, column, "not_null") for table, column in _REQUIRED),
    *(
        Constraint(table, column, "max_length")
        for table, column in _REQUIRED
        if column in MAX_LENGTH
    ),
    Constraint("app_users", "username", "min_length"),
    Constraint("app_users", "email", "email_shape"),
)


def find_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``table_name``, ``id`` and ``broken_rules`` for every row that violates a constraint."""

    def find_table_violations(name: str) -> DataFrame:
        labels = array(
            *(
                when(rule.is_broken(), rule.label())
                for rule in CONSTRAINTS
                if rule.table_name == name
            )
        )
        df = tables[name].select(lit(name), ID_COLUMNS[name], array_compact(labels))
        return df.toDF("table_name", "id", "broken_rules").filter(
            array_size("broken_rules") > 0
        )

    return reduce(DataFrame.unionByName, map(find_table_violations, tables))


def count_violations(violations: DataFrame) -> DataFrame:
    """Count the violations of each constraint, including constraints that have none."""

    def build_summary(rule: Constraint) -> Column:
        violation_count = count_if(array_contains("broken_rules", rule.label())).alias(
            "violations"
        )
        return struct(
            *(lit(value).alias(name) for name, value in rule._asdict().items()),
            violation_count,
        )

    return violations.agg(
        array(*map(build_summary, CONSTRAINTS)).alias("entries")
    ).select(inline("entries"))


def find_duplicate_values(users: DataFrame) -> DataFrame:
    """Find usernames and emails shared by multiple accounts, either exactly or after trimming and lowercasing."""
    values = users.unpivot(
        "user_id", list(UNIQUE_COLUMNS), "column_name", "value"
    ).dropna(subset=["value"])
    exact_counts = values.groupBy("column_name", "value").agg(
        count("*").alias("holders"), F.min("user_id").alias("first")
    )
    normalized_counts = exact_counts.groupBy(
        "column_name", lower(trim("value")).alias("folded")
    ).agg(
        F.sum("holders").alias("accounts"),
        F.sum(when(col("holders") > 1, col("holders")).otherwise(0)).alias(
            "exact_clashes"
        ),
        F.min("first").alias("first_user_id"),
    )
    return normalized_counts.filter(col("accounts") > 1)


def find_orphaned_rows(tables: Mapping[str, DataFrame], users: DataFrame) -> DataFrame:
    """Return the row count, lowest id and latest timestamp for each table and ``user_id`` missing from ``users``."""

    def aggregate_by_user(name: str) -> DataFrame:
        return (
            tables[name]
            .filter(col("user_id").isNotNull())
            .groupBy(lit(name).alias("table_name"), "user_id")
            .agg(
                count("*").alias("orphan_rows"),
                F.min(ID_COLUMNS[name]).alias("first_id"),
                F.max("date_searched").alias("last_seen"),
            )
        )

    user_stats = reduce(DataFrame.unionByName, map(aggregate_by_user, tables))
    return user_stats.join(users, "user_id", "left_anti").select(*user_stats.columns)
