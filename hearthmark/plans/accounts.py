"""Batch jobs and data quality audits for the web app's tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hearthmark.operators import accounts, activity, audits, form_queue
from hearthmark.schemas import TABLE_SCHEMAS
from hearthmark.sources.tables import read_table
from hearthmark.sources.versions import VersionedFolder, get_job_output
from hearthmark.sources.workspace import materialize


def _load_forms(spark: SparkSession, data_dir: str, *kinds: str) -> DataFrame:
    return accounts.select_forms_by_kind(
        read_table(spark, data_dir, "account_forms"), *kinds
    )


def _load_users(spark: SparkSession, data_dir: str, users_dir: str | None) -> DataFrame:
    """Load the latest user table published in ``users_dir``, falling back to the source table."""
    latest_version = users_dir and VersionedFolder(spark, users_dir).latest()
    return (
        latest_version.read("app_users", TABLE_SCHEMAS["app_users"])
        if latest_version
        else read_table(spark, data_dir, "app_users")
    )


def _apply_new_forms(data_dir: str, output: VersionedFolder, *kinds: str) -> DataFrame:
    """Apply the forms not yet processed into ``output``, and return the ``forms`` of all runs with their outcomes."""
    users = _load_users(output.spark, data_dir, output.path)
    forms = _load_forms(output.spark, data_dir, *kinds)
    processed = output.read_all("forms") if output.latest() else None
    validated = form_queue.validate_forms_in_order(
        forms.join(processed, "form_id", "left_anti") if processed else forms, users
    )
    quarantine = (
        (validated.unionByName(processed) if processed else validated)
        .filter("account_id IS NULL")
        .drop("account_id")
    )
    output.publish(
        app_users=form_queue.upsert_accepted_forms(users, validated),
        forms=validated,
        quarantine=quarantine,
    )
    return output.read_all("forms").filter(col("kind").isin(*kinds))


def register_accounts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the backlog of sign-ups in order, keeping usernames and email addresses unique.

    Publishes ``app_users`` with the new accounts and a ``quarantine`` of rejected forms. Later runs resume from that
    table and process only new forms, so no account is created twice and IDs remain stable.
    """
    output = get_job_output(spark, out_dir, "accounts")
    return _apply_new_forms(data_dir, output, accounts.REGISTER).select(
        "form_id", "outcome"
    )


def apply_account_forms(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply sign-ups and updates in order to one user table, so new accounts can be updated and released names reused.

    Publishes and resumes like ``register_accounts``, and can share its ``out_dir``. Returns each form's outcome along
    with the final state of the account that it created or updated.
    """
    output = get_job_output(spark, out_dir, "accounts")
    forms = _apply_new_forms(data_dir, output, accounts.REGISTER, accounts.UPDATE)
    users = _load_users(spark, data_dir, output.path)
    final_users = users.selectExpr(
        "user_id", "username AS final_username", "email AS final_email"
    )
    form_results = forms.selectExpr("form_id", "outcome", "account_id AS user_id").join(
        final_users, "user_id", "left"
    )
    return form_results.select("form_id", "outcome", *final_users.columns)


def update_accounts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    users_dir: str | None = None,
) -> DataFrame:
    """Merge each user's latest update into the user table, rejecting values that other users have or requested first.

    Starts from the table published in ``users_dir``, falling back to the source table. Publishes the new
    ``app_users`` together with a ``quarantine`` of invalid, orphaned and rejected forms.
    """
    users = _load_users(spark, data_dir, users_dir)
    forms = materialize(_load_forms(spark, data_dir, accounts.UPDATE))
    resolved = materialize(accounts.resolve_updates(forms, users))
    updated = accounts.apply_updates(users, resolved)
    rejected = resolved.filter(col("outcome") == accounts.REFUSED).withColumnRenamed(
        "outcome", "problem"
    )
    get_job_output(spark, out_dir, "account-updates").publish(
        app_users=updated.select(*users.columns),
        quarantine=accounts.with_validation_error(forms, users)
        .dropna(subset=["problem"])
        .unionByName(rejected),
    )
    return updated.select("user_id", "username", "email", "outcome")


def lookup_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the account for each password-reset form by email address."""
    return accounts.find_by_email(
        _load_forms(spark, data_dir, accounts.RESET),
        read_table(spark, data_dir, "app_users"),
    )


def audit_unique_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find usernames and email addresses that are duplicated across accounts."""
    return audits.find_duplicate_values(read_table(spark, data_dir, "app_users"))


def audit_constraints(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count violations of each not-null, length and email rule. Writes the rows and failed rules to ``offenders``."""
    violations = audits.find_violations(
        {name: read_table(spark, data_dir, name) for name in audits.ID_COLUMNS}
    )
    version = get_job_output(spark, out_dir, "constraint-audit").publish(
        offenders=violations
    )
    return audits.count_violations(version.read("offenders", violations.schema))


def audit_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the searches and valuation requests whose user does not exist."""
    tables = {
        name: read_table(spark, data_dir, name)
        for name in ("city_searches", "valuation_requests")
    }
    return audits.find_orphaned_rows(tables, read_table(spark, data_dir, "app_users"))


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's search count, valuation count and latest activity."""
    table_names = ("app_users", "city_searches", "valuation_requests")
    return activity.activity_per_user(
        *(read_table(spark, data_dir, name) for name in table_names)
    )


def search_demand_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare searched cities with the worklist and the stored listings to show what to collect next."""
    table_names = ("city_searches", "city_log", "listings")
    return activity.demand_and_coverage(
        *(read_table(spark, data_dir, name) for name in table_names)
    )


def valuation_quota_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each user's peak valuation count over a rolling 30-day window and the smallest plan that covers it."""
    return activity.quota_peaks(read_table(spark, data_dir, "valuation_requests"))
