"""DuckDB reference queries for the expected contents of the streaming tables once all input is processed."""

from hearthmark.plans.accounts_sql import NORMALIZED_LOCATION
from hearthmark.plans.common_sql import (
    CHAMPION,
    FLAT_LISTINGS,
    HOMES,
    HOUSES_ON_SALE,
    CLASSIFIED_RESPONSES,
    PAGES,
    RUN_TIME,
    format_each,
    model_predictions_cte,
    to_utc,
)
from hearthmark.plans.evaluation_sql import CHAMPION_ERRORS

INGESTED_LISTINGS = f"""
WITH {CLASSIFIED_RESPONSES}, {FLAT_LISTINGS}
SELECT response_id, slot, api, property_id, prop_type, state_code, price FROM flat_listings"""

CITY_PROGRESS = f"""
WITH {PAGES},
cities AS (SELECT api, state_code, city, count(*) AS responses FROM judged GROUP BY ALL),
plans AS (
    SELECT api, state_code, city, total, count(*) AS wanted, count(response_id) AS got FROM planned_pages GROUP BY ALL)
SELECT cities.*, total, coalesce(wanted, 1) AS pages_planned, coalesce(got, 0) AS pages_received,
    pages_planned = pages_received AS is_complete
FROM cities LEFT JOIN plans USING (api, state_code, city)"""

MEASURE_STATISTICS = f"""
WITH {HOMES},
cells AS (SELECT unnest([{format_each("'{0}'")}]) AS feature, unnest([{format_each("{0}")}]) AS cell FROM homes),
means AS (SELECT *, coalesce(avg(cell) OVER (PARTITION BY feature), 0) AS fill_value FROM cells)
SELECT feature, count(*) AS homes, count(*) - count(cell) AS missing, min(fill_value) AS fill_value,
    CASE WHEN min(cell) < max(cell) THEN stddev_pop(coalesce(cell, fill_value)) ELSE 1 END AS scale
FROM means GROUP BY feature"""

MONTHLY_ERRORS = f"""
WITH RECURSIVE {CHAMPION_ERRORS}
SELECT date_trunc('month', sold_on)::DATE AS month_start, count(*) AS homes, avg(miss) AS bias, avg(miss * miss) AS mse,
    avg(abs(miss)) AS mae, max(abs(miss)) AS max_error
FROM errors WHERE sold_on IS NOT NULL GROUP BY month_start"""

LATEST_VALUATIONS = f"""
WITH RECURSIVE {HOUSES_ON_SALE}, {CHAMPION}, {model_predictions_cte("houses", "offer_id", "champion")}
SELECT property_id, offer_id, {to_utc("collected_at")} AS collected_at, list_price, exp(prediction) AS estimate
FROM houses LEFT JOIN predictions ON id = offer_id WHERE property_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY property_id ORDER BY houses.collected_at DESC, offer_id DESC) = 1"""

SEARCH_OUTCOMES = f"""
WITH judged AS (
    SELECT search_id, {to_utc("date_searched")} AS typed_at, CASE
        WHEN city IS NULL OR state_code IS NULL OR user_id IS NULL THEN 'missing_value'
        WHEN length(city) > 100 OR length(state_code) > 2 THEN 'too_long'
        WHEN user_id NOT IN (SELECT user_id FROM app_users) THEN 'unknown_user'
        ELSE 'inserted' END AS outcome
    FROM city_searches)
SELECT search_id, outcome, coalesce(typed_at, if(outcome = 'inserted', {RUN_TIME}, NULL)) AS date_searched
FROM judged"""

DAILY_SEARCH_COUNTS = f"""
WITH searches AS (SELECT {to_utc("date_searched")}::DATE AS searched_on, {NORMALIZED_LOCATION}, user_id FROM city_searches)
SELECT searched_on, state_code, city, count(*) AS searches, count(DISTINCT user_id) AS searchers
FROM searches WHERE searched_on IS NOT NULL AND state_code IS NOT NULL AND city IS NOT NULL GROUP BY ALL"""
