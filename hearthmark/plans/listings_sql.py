"""DuckDB SQL equivalents of the jobs in :mod:`hearthmark.plans.listings`."""

from hearthmark.plans.common_sql import CLEAN_LISTINGS, HOMES

DISTINCT_LISTINGS = (
    f"WITH {CLEAN_LISTINGS} SELECT row_id, property_id, copies FROM first_copies"
)

REJECTION_FUNNEL = f"""
WITH {CLEAN_LISTINGS},
reasons AS (
    SELECT state_code, CASE
        WHEN row_id NOT IN (SELECT row_id FROM first_copies) THEN 'duplicate'
        WHEN prop_type IS DISTINCT FROM 'single_family' THEN 'other_type'
        WHEN price IS NULL THEN 'no_price'
        WHEN lon IS NULL OR lat IS NULL THEN 'no_location'
        WHEN state_code IS NULL THEN 'no_state'
        WHEN price <= 0 THEN 'price_not_positive'
        ELSE 'kept' END AS reason
    FROM clean_listings)
SELECT state_code, reason, count(*) AS row_count FROM reasons GROUP BY ALL"""

LISTING_PAGES = """
WITH named AS (
    SELECT upper(state_code) AS state_code, upper(city) AS city, sold_on, row_id
    FROM listings WHERE state_code IS NOT NULL AND city IS NOT NULL),
placed AS (
    SELECT *, count(*) OVER (PARTITION BY state_code, city) AS total,
        row_number() OVER (PARTITION BY state_code, city ORDER BY sold_on DESC NULLS LAST, row_id) - 1 AS place
    FROM named)
SELECT state_code, city, place // 200 * 200 AS page_offset, total, list(row_id ORDER BY place) AS row_ids
FROM placed GROUP BY ALL"""

STATE_PRICES = f"""
WITH {HOMES}
SELECT state_code, count(*) AS homes, avg(label) AS mean_log_price, median(price) AS median_price,
    avg(price / building_size) FILTER (building_size > 0) AS mean_price_per_sqft
FROM homes GROUP BY state_code"""

CITY_PRICE_LINES = f"""
WITH {HOMES},
sized AS (
    SELECT upper(state_code) AS state_code, upper(city) AS city, building_size / 1000 AS area, label
    FROM homes WHERE city IS NOT NULL AND building_size > 0)
SELECT state_code, city, count(*) AS homes,
    CASE WHEN count(DISTINCT area) > 1 THEN regr_slope(label, area) END AS slope,
    CASE WHEN count(DISTINCT area) > 1 THEN regr_intercept(label, area) END AS intercept,
    CASE WHEN count(DISTINCT area) > 1 AND count(DISTINCT label) > 1 THEN regr_r2(label, area) END AS r2
FROM sized GROUP BY state_code, city"""
