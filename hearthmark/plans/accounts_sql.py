"""DuckDB reference queries for the jobs in :mod:`hearthmark.plans.accounts` that can be expressed in SQL."""

from hearthmark.plans.common_sql import format_each, parse_log_timestamp, to_utc

_EMAIL_PART_PATTERN = r"[^\s\v\x85\p{Z}@]+"
_IS_EMAIL = rf"regexp_full_match(email, '{_EMAIL_PART_PATTERN}@{_EMAIL_PART_PATTERN}\.{_EMAIL_PART_PATTERN}')"

_CONFLICT_TEMPLATE = """(c.{0} IS DISTINCT FROM c.old_{0} AND (
    EXISTS (SELECT 1 FROM app_users AS u WHERE u.{0} = c.{0} AND u.user_id <> c.user_id)
    OR EXISTS (SELECT 1 FROM candidates AS e WHERE e.{0} = c.{0} AND e.{0} IS DISTINCT FROM e.old_{0}
        AND (e.submitted_at, e.form_id) < (c.submitted_at, c.form_id))))"""

UPDATED_ACCOUNTS = f"""
WITH candidates AS (
    SELECT f.*, u.username AS old_username, u.email AS old_email
    FROM (
        SELECT * FROM account_forms WHERE kind = 'update' AND length(username) BETWEEN 2 AND 20
            AND trim(username, ' ') <> '' AND length(email) <= 120 AND {_IS_EMAIL}
    ) AS f JOIN app_users AS u USING (user_id)
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY submitted_at DESC, form_id DESC) = 1),
judged AS (
    SELECT *, if({format_each(_CONFLICT_TEMPLATE, ("username", "email"), " OR ")}, 'refused', 'applied') AS outcome FROM candidates AS c)
SELECT user_id, if(j.outcome = 'applied', j.username, u.username) AS username,
    if(j.outcome = 'applied', j.email, u.email) AS email, coalesce(j.outcome, 'none') AS outcome
FROM app_users AS u LEFT JOIN judged AS j USING (user_id)"""

RESET_ACCOUNTS = """
SELECT form_id, count(user_id) AS matches, min(user_id) AS user_id, first(username ORDER BY user_id) AS username
FROM (SELECT DISTINCT form_id, email FROM account_forms WHERE kind = 'reset') LEFT JOIN app_users USING (email)
GROUP BY form_id"""

DUPLICATE_ACCOUNT_VALUES = """
WITH held AS (
    SELECT user_id, unnest(['username', 'email']) AS column_name, unnest([username, email]) AS content FROM app_users),
counted AS (SELECT *, count(*) OVER (PARTITION BY column_name, content) AS holders FROM held WHERE content IS NOT NULL)
SELECT column_name, lower(trim(content, ' ')) AS folded, count(*) AS accounts,
    count(*) FILTER (holders > 1) AS exact_clashes, min(user_id) AS first_user_id
FROM counted GROUP BY ALL HAVING count(*) > 1"""

_CONSTRAINT_CHECKS = (
    *(
        ("app_users", name, "not_null", f"{name} IS NULL")
        for name in ("username", "email", "password_hash")
    ),
    *(
        ("city_searches", name, "not_null", f"{name} IS NULL")
        for name in ("city", "state_code", "date_searched", "user_id")
    ),
    *(
        ("valuation_requests", name, "not_null", f"{name} IS NULL")
        for name in ("address", "date_searched", "user_id")
    ),
    ("app_users", "username", "max_length", "length(username) > 20"),
    ("app_users", "email", "max_length", "length(email) > 120"),
    ("app_users", "password_hash", "max_length", "length(password_hash) > 60"),
    ("city_searches", "city", "max_length", "length(city) > 100"),
    ("city_searches", "state_code", "max_length", "length(state_code) > 2"),
    ("valuation_requests", "address", "max_length", "length(address) > 100"),
    ("app_users", "username", "min_length", "length(username) < 2"),
    ("app_users", "email", "email_shape", f"NOT {_IS_EMAIL}"),
)

CONSTRAINT_VIOLATIONS = "\nUNION ALL\n".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, '{rule}' AS rule_name, count(*) AS violations
    FROM {table} WHERE {violation_condition}"""
    for table, column, rule, violation_condition in _CONSTRAINT_CHECKS
)

ORPHANS = f"""
WITH owned AS (
    SELECT 'city_searches' AS table_name, search_id AS id, user_id, date_searched FROM city_searches
    UNION ALL
    SELECT 'valuation_requests', request_id, user_id, date_searched FROM valuation_requests)
SELECT table_name, user_id, count(*) AS orphan_rows, min(id) AS first_id, {to_utc("max(date_searched)")} AS last_seen
FROM owned ANTI JOIN app_users USING (user_id) WHERE user_id IS NOT NULL GROUP BY table_name, user_id"""

_LATEST_PER_USER = """
    SELECT *, count(*) OVER (PARTITION BY user_id) AS total FROM {}
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY date_searched DESC NULLS LAST, {} DESC) = 1"""

USER_ACTIVITY = f"""
WITH s AS ({_LATEST_PER_USER.format("city_searches", "search_id")}), v AS ({_LATEST_PER_USER.format("valuation_requests", "request_id")})
SELECT user_id, coalesce(s.total, 0) AS searches, coalesce(v.total, 0) AS valuations, city AS last_city,
    state_code AS last_state, address AS last_address,
    {to_utc("greatest(s.date_searched, v.date_searched)")} AS last_active
FROM app_users LEFT JOIN s USING (user_id) LEFT JOIN v USING (user_id)"""

NORMALIZED_LOCATION = "nullif(upper(trim(state_code, ' ')), '') AS state_code, nullif(upper(trim(city, ' ')), '') AS city"

DEMAND_AND_COVERAGE = f"""
WITH demand AS (
    SELECT {NORMALIZED_LOCATION}, count(*) AS searches, count(DISTINCT user_id) AS searchers FROM city_searches GROUP BY 1, 2),
held AS (SELECT {NORMALIZED_LOCATION}, count(*) AS listing_rows FROM listings GROUP BY 1, 2),
listed AS (
    SELECT {NORMALIZED_LOCATION}, true AS in_worklist, max({parse_log_timestamp("sold_modified")}) AS last_collected FROM city_log GROUP BY 1, 2)
SELECT demand.*, coalesce(listing_rows, 0) AS listing_rows, coalesce(in_worklist, false) AS in_worklist, last_collected
FROM demand LEFT JOIN held USING (state_code, city) LEFT JOIN listed USING (state_code, city)
WHERE demand.state_code IS NOT NULL AND demand.city IS NOT NULL"""

QUOTA_PEAKS = f"""
WITH dated AS (
    SELECT user_id, {to_utc("date_searched")} AS moment FROM valuation_requests
    WHERE user_id IS NOT NULL AND date_searched IS NOT NULL),
loads AS (
    SELECT *, count(*) OVER (
        PARTITION BY user_id ORDER BY epoch_us(moment) RANGE BETWEEN 720 * 3600000000 - 1 PRECEDING AND CURRENT ROW
    ) AS burden FROM dated)
SELECT user_id, count(*) AS requests, max(burden) AS peak, first(moment ORDER BY burden DESC, moment) AS peak_at,
    CASE WHEN max(burden) <= 5 THEN 5 WHEN max(burden) <= 10 THEN 10 WHEN max(burden) <= 25 THEN 25 END AS plan_size
FROM loads GROUP BY user_id"""
