"""DuckDB SQL equivalents of the jobs in :mod:`hearthmark.plans.valuation` that can be expressed in SQL."""

from hearthmark.plans.common_sql import (
    CHAMPION,
    CLEAN_LISTINGS,
    HOMES,
    HOUSES_ON_SALE,
    format_each,
    model_inputs_cte,
    model_predictions_cte,
    to_utc,
)
from hearthmark.schemas import MODEL_INPUTS

PREPARED_OFFERS = f"""
WITH {HOUSES_ON_SALE}, {CHAMPION}, {model_inputs_cte("houses", "offer_id", "champion")}
SELECT id AS offer_id, model_id, {format_each("scaled[{1}] AS {0}", MODEL_INPUTS)},
    (len(raw) - list_count(raw))::INT AS filled_inputs
FROM inputs"""

FEATURE_DRIFT = f"""
WITH {HOUSES_ON_SALE}, {CHAMPION}, {model_inputs_cte("houses", "offer_id", "champion")},
cells AS (
    SELECT date_trunc('month', {to_utc("collected_at")})::DATE AS month_start,
        unnest([{format_each("'{0}'", MODEL_INPUTS)}]) AS feature, unnest(raw) AS given, unnest(scaled) AS cell
    FROM inputs JOIN houses ON id = offer_id)
SELECT month_start, feature, count(*) AS offer_count, count(*) - count(given) AS missing, avg(cell) AS mean_scaled,
    stddev_pop(cell) AS deviation_scaled
FROM cells GROUP BY ALL"""

OFFER_PREDICTIONS = f"""
WITH RECURSIVE {HOUSES_ON_SALE}, {CHAMPION}, {model_predictions_cte("houses", "offer_id", "champion")}
SELECT offer_id, model_id, prediction, exp(prediction) AS estimate,
    CASE WHEN list_price > 0 THEN list_price / exp(prediction) END AS ask_ratio
FROM predictions JOIN houses ON id = offer_id"""

OFFER_COMPARABLES = f"""
WITH {HOUSES_ON_SALE}, {HOMES},
pairs AS (
    SELECT offer_id, row_id, label, 2 * 6371 * asin(least(1, sqrt(pow(sin(radians(h.lat - o.lat) / 2), 2)
        + cos(radians(h.lat)) * cos(radians(o.lat)) * pow(sin(radians(h.lon - o.lon) / 2), 2)))) AS km
    FROM houses AS o, homes AS h
    WHERE abs(o.lon) <= 180 AND abs(o.lat) <= 90 AND abs(h.lon) <= 180 AND abs(h.lat) <= 90),
nearest AS (SELECT * FROM pairs QUALIFY row_number() OVER (PARTITION BY offer_id ORDER BY km, row_id) <= 5)
SELECT offer_id, list(row_id ORDER BY row_id) AS row_ids, exp(avg(label)) AS estimate, max(km) AS farthest_km
FROM nearest GROUP BY offer_id"""

_ADDRESS_KEY = "regexp_replace(trim(upper({}), ' '), ' +', ' ', 'g')"

ADDRESS_VALUATIONS = f"""
WITH RECURSIVE {CLEAN_LISTINGS}, {CHAMPION},
addresses AS (
    SELECT {_ADDRESS_KEY.format("address_line || ', ' || city || ', ' || state_code")} AS known, max(row_id) AS row_id
    FROM listings WHERE prop_type = 'single_family' GROUP BY known),
found AS (
    SELECT request_id, row_id FROM valuation_requests LEFT JOIN addresses ON known = {_ADDRESS_KEY.format("address")}),
wanted AS (SELECT * FROM clean_listings SEMI JOIN found USING (row_id)),
{model_predictions_cte("wanted", "row_id", "champion")}
SELECT request_id, row_id, exp(prediction) AS estimate FROM found LEFT JOIN predictions ON id = row_id"""

OFFER_BACKTEST = f"""
WITH RECURSIVE {HOMES}, {HOUSES_ON_SALE},
matched AS (
    SELECT row_id, price, houses.* FROM homes JOIN houses USING (property_id) WHERE {to_utc("collected_at")} < sold_on
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY collected_at DESC, offer_id DESC) = 1),
dated AS (
    SELECT *, (SELECT model_id FROM model_versions WHERE trained_at <= collected_at AND isfinite(test_mse)
        ORDER BY test_mse, trained_at, model_id LIMIT 1) AS model_id
    FROM matched),
{model_predictions_cte("matched", "row_id", "model_versions")}
SELECT row_id, offer_id, dated.model_id, exp(prediction) AS estimate, estimate / price AS estimate_to_price,
    if(list_price > 0, list_price / price, NULL) AS ask_to_price
FROM dated LEFT JOIN predictions ON id = row_id AND predictions.model_id = dated.model_id"""
