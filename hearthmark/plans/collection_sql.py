"""DuckDB SQL equivalents of the jobs in :mod:`hearthmark.plans.collection`."""

from hearthmark.plans.common_sql import (
    FLAT_LISTINGS,
    PAGES,
    RUN_TIME,
    parse_log_timestamp,
)

_STALE_BEFORE = f"{RUN_TIME} - INTERVAL 365 DAY"

SOLD_COLLECTION_REPORT = f"""
WITH {PAGES},
cities AS (
    SELECT state_code, city, sum(len(items))::BIGINT AS found, count(*) FILTER (response_id IS NULL) AS missed
    FROM planned_pages WHERE api = 'sold' GROUP BY ALL),
answered AS (SELECT DISTINCT state_code, city FROM judged WHERE api = 'sold' AND page_offset = 0),
lines AS (
    SELECT l.*, found, missed, CASE
        WHEN NOT coalesce({parse_log_timestamp("sold_modified")} < {_STALE_BEFORE}, false) THEN 'not_due'
        WHEN a.city IS NULL THEN 'unanswered' WHEN c.city IS NULL THEN 'deleted' ELSE 'collected' END AS outcome
    FROM city_log AS l
    LEFT JOIN cities AS c ON c.state_code = upper(l.state_code) AND c.city = upper(l.city)
    LEFT JOIN answered AS a ON a.state_code = upper(l.state_code) AND a.city = upper(l.city))
SELECT line_no, outcome, if(outcome = 'collected', state_code || '-' || city || '.csv.gz', NULL) AS object_key,
    if(outcome = 'collected', found, NULL) AS listing_count, if(outcome = 'collected', missed, NULL) AS missed_pages,
    if(outcome = 'collected', {RUN_TIME}::VARCHAR, sold_modified) AS sold_modified
FROM lines"""

COLLECTED_SALE_LISTINGS = f"""
WITH {PAGES}, {FLAT_LISTINGS},
due AS (
    SELECT DISTINCT upper(state_code) AS state_code, upper(city) AS city
    FROM city_log WHERE {parse_log_timestamp("sale_modified")} < {_STALE_BEFORE})
SELECT p.state_code, p.city, page_offset::INT AS page_offset, slot, property_id, nullif(prop_type, '') AS prop_type,
    price AS list_price, beds, building_size, lat
FROM planned_pages AS p JOIN due USING (state_code, city) JOIN flat_listings USING (response_id)
WHERE p.api = 'sale'"""

STALE_CITIES = f"""
WITH stamps AS (
    SELECT *, 'sale' AS api, {parse_log_timestamp("sale_modified")} AS last_collected FROM city_log
    UNION ALL
    SELECT *, 'sold', {parse_log_timestamp("sold_modified")} FROM city_log)
SELECT line_no, api, last_collected, upper(state_code) AS request_state, upper(city) AS request_city,
    state_code || '-' || city || '.csv.gz' AS object_key
FROM stamps WHERE last_collected < {_STALE_BEFORE} AND state_code IS NOT NULL AND city IS NOT NULL"""

BUDGETED_WORKLIST = f"""
WITH {PAGES},
allowance AS (
    SELECT coalesce(arg_max(requests_remaining, response_id), 0) AS budget
    FROM api_responses WHERE api = 'sold' AND requests_remaining IS NOT NULL),
due AS (
    SELECT line_no, greatest(coalesce(ceil(total / 200), 1), 1)::BIGINT AS calls
    FROM city_log AS l LEFT JOIN received AS r
        ON api = 'sold' AND page_offset = 0 AND r.state_code = upper(l.state_code) AND r.city = upper(l.city)
    WHERE {parse_log_timestamp("sold_modified")} < {_STALE_BEFORE})
SELECT line_no, calls, (budget + calls - sum(calls) OVER (ORDER BY line_no))::BIGINT AS budget_before,
    budget > 50 AND budget_before >= 50 AS granted
FROM due, allowance"""

LATIN1_WORKLIST = rf"""
SELECT line_no, nullif(city, '') AS city, nullif(state_code, '') AS state_code,
    {parse_log_timestamp("sale_modified")} AS sale_collected, {parse_log_timestamp("sold_modified")} AS sold_collected
FROM city_log WHERE NOT regexp_matches(concat(city, state_code, sale_modified, sold_modified), '[^\x00-\xFF]')"""
