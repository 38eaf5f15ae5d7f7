"""DuckDB SQL equivalents of the jobs in :mod:`hearthmark.plans.responses`."""

from hearthmark.plans.common_sql import (
    FLAT_LISTINGS,
    CLASSIFIED_RESPONSES,
    PAGES,
    to_utc,
)

RESPONSE_VERDICTS = f"""
WITH {CLASSIFIED_RESPONSES}
SELECT response_id, api, CASE WHEN malformed THEN 'malformed' WHEN valid THEN 'valid' ELSE 'refused' END AS verdict,
    total, len(items)::INT AS listing_count
FROM judged"""

FLATTENED_RESPONSES = (
    f"WITH {CLASSIFIED_RESPONSES}, {FLAT_LISTINGS} SELECT * FROM flat_listings"
)

FIELD_PROFILE = f"""
WITH RECURSIVE {CLASSIFIED_RESPONSES},
fields AS (
    SELECT api, NULL::VARCHAR AS field_path, unnest(items) AS content FROM judged
    UNION ALL
    SELECT api, concat_ws('.', field_path, name), json_extract(content, '$."' || name || '"')
    FROM (SELECT *, unnest(json_keys(content)) AS name FROM fields WHERE json_type(content) = 'OBJECT'))
SELECT api, field_path, count(*) AS present, count(*) FILTER (json_type(content) <> 'NULL') AS filled
FROM fields WHERE json_type(content) <> 'OBJECT' AND field_path IS NOT NULL GROUP BY ALL"""

REMAINING_PAGES = f"""
WITH {PAGES}
SELECT api, state_code, city, page_offset, total, response_id IS NOT NULL AS received
FROM planned_pages WHERE page_offset > 0"""

MISSED_PAGE_LOG = f"""
WITH {PAGES}
SELECT state_code, city, page_offset::BIGINT AS page_offset, count(*) AS entries, false AS is_new
FROM missed_log GROUP BY ALL
UNION ALL
SELECT state_code, city, page_offset, 1, true
FROM planned_pages ANTI JOIN missed_log USING (state_code, city, page_offset)
WHERE api = 'sold' AND response_id IS NULL"""

RECOVERED_PAGES = f"""
WITH {CLASSIFIED_RESPONSES}
SELECT state_code, city, page_offset, count(response_id) AS attempts, max(response_id) FILTER (valid) AS response_id,
    (arg_max(len(items), response_id) FILTER (valid))::INT AS listing_count
FROM (SELECT DISTINCT state_code, city, page_offset FROM missed_log WHERE collected = -1)
LEFT JOIN (SELECT * FROM judged WHERE api = 'sold') USING (state_code, city, page_offset)
GROUP BY state_code, city, page_offset"""

DAILY_HEALTH = f"""
WITH {CLASSIFIED_RESPONSES},
attempts AS (
    SELECT *, NOT lag(valid) OVER (PARTITION BY api, state_code, city, page_offset ORDER BY response_id) AS is_retry
    FROM judged)
SELECT api, {to_utc("fetched_at")}::DATE AS fetched_on, count(*) AS calls, count(*) FILTER (NOT valid) AS failures,
    count(*) FILTER (is_retry) AS retries, count(*) FILTER (is_retry AND valid) AS rescued,
    min(requests_remaining) AS lowest_remaining
FROM attempts GROUP BY ALL"""
