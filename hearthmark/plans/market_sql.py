"""DuckDB SQL equivalents of the jobs in :mod:`hearthmark.plans.market` that can be expressed in SQL."""

from hearthmark.plans.common_sql import (
    CHAMPION,
    HOUSES_ON_SALE,
    model_predictions_cte,
    to_utc,
)

_NORMALIZED_LOCATION = "upper(nullif(trim(state_code, ' '), '')) AS state_code, upper(nullif(trim(city, ' '), '')) AS city"

CITY_BARGAINS = f"""
WITH RECURSIVE {HOUSES_ON_SALE}, {CHAMPION},
demand AS (SELECT *, count(*) AS searches FROM (SELECT {_NORMALIZED_LOCATION} FROM city_searches) GROUP BY ALL),
latest AS (
    SELECT * REPLACE ({_NORMALIZED_LOCATION}) FROM houses WHERE property_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY property_id ORDER BY collected_at DESC, offer_id DESC) = 1),
{model_predictions_cte("latest", "offer_id", "champion")},
priced AS (
    SELECT *, exp(prediction) AS estimate, list_price / exp(prediction) AS ask_ratio
    FROM latest JOIN demand USING (state_code, city) JOIN predictions ON id = offer_id)
SELECT state_code, city,
    (row_number() OVER (PARTITION BY state_code, city ORDER BY round(ask_ratio, 9), offer_id))::INT AS place,
    searches, property_id, offer_id, list_price, estimate, ask_ratio
FROM priced WHERE ask_ratio >= 0.5 AND ask_ratio < 1 QUALIFY place <= 10"""

PRICE_CHANGES = f"""
WITH {HOUSES_ON_SALE},
traced AS (
    SELECT *, lag(list_price) OVER (PARTITION BY property_id ORDER BY collected_at, offer_id) AS earlier
    FROM houses WHERE property_id IS NOT NULL AND list_price > 0)
SELECT state_code, date_trunc('month', {to_utc("collected_at")})::DATE AS month_start, count(*) AS offer_count,
    count(earlier) AS repeats, count(*) FILTER (list_price < earlier) AS cuts,
    count(*) FILTER (list_price > earlier) AS raises, exp(avg(ln(list_price / earlier))) - 1 AS mean_change
FROM traced GROUP BY ALL"""
