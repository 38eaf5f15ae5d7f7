"""Web app accounts: form validation rules and merging each user's latest update."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    length,
    lit,
    min_by,
    struct,
    trim,
    when,
)

from hearthmark.functions.numbers import null_to_zero
from hearthmark.functions.text import is_email
from hearthmark.operators.joins import lookup_join
from hearthmark.operators.ordered import first_row_per_group
from hearthmark.sources.workspace import materialize

# Field length limits enforced by the app, in characters.
MAX_LENGTH = {
    "username": 20,
    "email": 120,
    "password_hash": 60,
    "city": 100,
    "state_code": 2,
    "address": 100,
}
MIN_USERNAME_LENGTH = 2

UNIQUE_COLUMNS = ("username", "email")
FORM_ORDER_COLUMNS = ("submitted_at", "form_id")
REGISTER = "register"
UPDATE = "update"
RESET = "reset"
APPLIED = "applied"
INSERTED = "inserted"
REFUSED = "refused"
INVALID = "invalid"


def select_forms_by_kind(forms: DataFrame, *kinds: str) -> DataFrame:
    """Return the deduplicated forms of the given kinds."""
    return forms.filter(col("kind").isin(*kinds)).distinct()


def is_valid_form() -> Column:
    """Return whether a form's username and email are well-formed, without checking uniqueness. Never null."""
    username = col("username")
    email = col("email")
    valid_name = length(username).between(
        MIN_USERNAME_LENGTH, MAX_LENGTH["username"]
    ) & (trim(username) != "")
    valid_email = (length(email) <= MAX_LENGTH["email"]) & is_email(email)
    return coalesce(valid_name & valid_email, lit(False))


def with_validation_error(forms: DataFrame, users: DataFrame) -> DataFrame:
    """Add each update form's validation error as ``problem``: 'invalid', 'ownerless' (unknown user) or null."""
    known_users = users.select("user_id", lit(True).alias("has_owner"))
    error = when(~is_valid_form(), INVALID).when(col("has_owner").isNull(), "ownerless")
    return lookup_join(forms, known_users, ["user_id"]).select(
        *forms.columns, error.alias("problem")
    )


def resolve_updates(forms: DataFrame, users: DataFrame) -> DataFrame:
    """Return each existing user's latest valid update form, with its ``outcome``: 'applied' or 'refused'.

    A form requests the values that differ from the stored ones. Each value is granted to the earliest request, and only
    if no user already has it. A form is applied if all of its requested values are granted.
    """
    stored = users.select(
        "user_id", *(col(column).alias(f"stored_{column}") for column in UNIQUE_COLUMNS)
    )
    latest = first_row_per_group(
        forms.filter(is_valid_form()),
        ["user_id"],
        [desc(name) for name in FORM_ORDER_COLUMNS],
    )
    candidates = materialize(latest.join(stored, "user_id"))

    resolved, all_granted = candidates, lit(True)
    for column in UNIQUE_COLUMNS:
        is_changed = ~col(column).eqNullSafe(col(f"stored_{column}"))
        earliest_user = min_by("user_id", struct(*FORM_ORDER_COLUMNS)).alias("user_id")
        first_requests = (
            candidates.filter(is_changed).groupBy(column).agg(earliest_user)
        )
        granted = first_requests.join(
            users.select(column).distinct(), column, "left_anti"
        )
        resolved = resolved.join(
            granted.withColumnRenamed(column, f"granted_{column}"), "user_id", "left"
        )
        all_granted &= ~is_changed | col(f"granted_{column}").isNotNull()
    return resolved.select(
        *forms.columns, when(all_granted, APPLIED).otherwise(REFUSED).alias("outcome")
    )


def apply_updates(users: DataFrame, resolved_forms: DataFrame) -> DataFrame:
    """Merge the applied forms into the user table and add each user's ``outcome`` ('none' if they have no form)."""
    updates = resolved_forms.select(
        "user_id", struct(*UNIQUE_COLUMNS).alias("wanted"), "outcome"
    )
    is_applied = col("outcome") == APPLIED
    values = {
        column: when(is_applied, col("wanted")[column]).otherwise(col(column))
        for column in UNIQUE_COLUMNS
    }
    return (
        users.join(updates, "user_id", "left")
        .withColumns(values)
        .drop("wanted")
        .fillna("none", ["outcome"])
    )


def find_by_email(forms: DataFrame, users: DataFrame) -> DataFrame:
    """For each form, return the number of accounts with an exact email match, and the match with the lowest id."""
    accounts = users.groupBy("email").agg(
        count("*").alias("matches"),
        F.min("user_id").alias("user_id"),
        min_by("username", "user_id").alias("username"),
    )
    joined = lookup_join(forms.select("form_id", "email"), accounts, ["email"])
    return joined.select(
        "form_id", null_to_zero("matches").alias("matches"), "user_id", "username"
    )


def validate_searches(
    searches: DataFrame, users: DataFrame, default_time: Column
) -> DataFrame:
    """Add the ``outcome`` of inserting each search. Inserted searches without a timestamp get ``default_time``."""
    joined = lookup_join(
        searches, users.select("user_id", lit(True).alias("has_owner")), ["user_id"]
    )
    too_long = (length("city") > MAX_LENGTH["city"]) | (
        length("state_code") > MAX_LENGTH["state_code"]
    )
    outcome = (
        when(
            col("city").isNull() | col("state_code").isNull() | col("user_id").isNull(),
            "missing_value",
        )
        .when(too_long, "too_long")
        .when(col("has_owner").isNull(), "unknown_user")
        .otherwise(INSERTED)
    )
    date_searched = coalesce(
        "date_searched", when(col("outcome") == INSERTED, default_time)
    )
    return joined.select(*searches.columns, outcome.alias("outcome")).withColumn(
        "date_searched", date_searched
    )
