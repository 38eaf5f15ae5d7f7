"""DuckDB SQL expressions and common table expressions (CTEs) shared by the ``*_sql`` modules."""

from hearthmark.schemas import FEATURES, MEASURES

RUN_TIME = "TIMESTAMP '2021-03-01 00:00:00'"


def format_each(template: str, names=MEASURES, separator: str = ", ") -> str:
    """Format ``template`` for each name and join the results. ``{0}`` is the name and ``{1}`` its 1-based index."""
    return separator.join(
        template.format(name, index) for index, name in enumerate(names, 1)
    )


def finite_or_null(expr: str) -> str:
    """Return SQL that replaces NaN and infinite doubles with null."""
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def number(expr: str) -> str:
    """Return SQL that parses a string as a finite double, or null if it is invalid."""
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN {finite_or_null(f'TRY_CAST({expr} AS DOUBLE)')} END"


def parse_log_timestamp(expr: str) -> str:
    """Return SQL that parses a worklist timestamp string, or null if it is invalid."""
    pattern = "[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN TRY_CAST({expr} AS TIMESTAMP) END"


def to_utc(expr: str) -> str:
    """Return SQL that converts a timestamp to a timezone-naive UTC timestamp."""
    return f"make_timestamp(epoch_us({expr}))"


CLEAN_LISTINGS = f"""
clean_listings AS (SELECT * REPLACE ({format_each(finite_or_null("{0}") + " AS {0}", (*MEASURES, "price"))}) FROM listings),
first_copies AS (
    SELECT min(row_id) AS row_id, count(*) AS copies, * EXCLUDE (row_id) FROM clean_listings GROUP BY ALL)"""

HOMES = f"""{CLEAN_LISTINGS},
homes AS (
    SELECT *, ln(price) AS label FROM first_copies
    WHERE prop_type = 'single_family' AND price > 0
        AND lon IS NOT NULL AND lat IS NOT NULL AND state_code IS NOT NULL)"""

SPLIT_HOMES = f"""{HOMES},
split_homes AS (
    SELECT *, count(*) OVER (PARTITION BY state_code) AS state_homes,
        CASE WHEN row_number() OVER (PARTITION BY state_code ORDER BY md5('42|' || row_id), row_id)
            <= round(count(*) OVER (PARTITION BY state_code) / 5) THEN 'test' ELSE 'train' END AS split
    FROM homes)"""

FEATURED_HOMES = f"""{SPLIT_HOMES},
states AS (
    SELECT state_code, (row_number() OVER (ORDER BY min(row_id)) - 1)::INT AS state_encoding
    FROM homes GROUP BY state_code),
featured AS (
    SELECT *, coalesce(price / nullif(building_size, 0), -1) AS price_per_sqft,
        coalesce(price / nullif(lot_size, 0), -1) AS price_per_lot,
        coalesce(baths_full, 0) + coalesce(baths_half, 0) + coalesce(beds, 0) AS total_rooms
    FROM split_homes JOIN states USING (state_code))"""

_TRAIN_WINDOW = "FILTER (split = 'train') OVER ()"
_IMPUTE_TEMPLATE = f"coalesce({{0}}, avg({{0}}) {_TRAIN_WINDOW}, 0) AS {{0}}"
_STDDEV_TEMPLATE = f"CASE WHEN min({{0}}) {_TRAIN_WINDOW} < max({{0}}) {_TRAIN_WINDOW} THEN stddev_pop({{0}}) {_TRAIN_WINDOW} ELSE 1 END"
_SCALE_TEMPLATE = f"({{0}} - avg({{0}}) {_TRAIN_WINDOW}) / {_STDDEV_TEMPLATE} AS {{0}}"

SCALED_HOMES = f"""{FEATURED_HOMES},
filled AS (SELECT row_id, split, label, {format_each(_IMPUTE_TEMPLATE, FEATURES)} FROM featured),
scaled AS (SELECT row_id, split, {format_each(_SCALE_TEMPLATE, FEATURES)}, label FROM filled)"""

HOUSES_ON_SALE = f"""
flat_offers AS (
    SELECT DISTINCT offer_id, property_id, collected_at, list_price, year_built, baths_full, baths_half, beds,
        lot_size.size AS lot_size, building_size.size AS building_size, address.lon AS lon, address.lat AS lat,
        address.state_code AS state_code, address.city AS city
    FROM offers WHERE prop_type = 'single_family'),
houses AS (SELECT * REPLACE ({format_each(finite_or_null("{0}") + " AS {0}", (*MEASURES, "list_price"))}) FROM flat_offers)"""

CHAMPION = """
champion AS (SELECT * FROM model_versions WHERE isfinite(test_mse) ORDER BY test_mse, trained_at, model_id LIMIT 1)"""


def model_inputs_cte(source_table: str, id_column: str, models_table: str) -> str:
    """Build the ``inputs`` CTE: raw and scaled features for each row and model, with ``id_column`` aliased as id."""
    return f"""
raw_inputs AS (
    SELECT r.{id_column} AS id, model_id, fill_values, centers, scales, weights, intercept,
        [{format_each("{0}")}, coalesce(baths_full, 0) + coalesce(baths_half, 0) + coalesce(beds, 0),
            CASE WHEN state_code IS NOT NULL THEN list_position(state_codes, state_code) - 1 END] AS raw
    FROM {source_table} AS r, {models_table}),
inputs AS (
    SELECT id, model_id, weights, intercept, raw,
        list_transform(raw, lambda x, i: (coalesce(x, fill_values[i]) - centers[i]) / scales[i]) AS scaled
    FROM raw_inputs)"""


def model_predictions_cte(source_table: str, id_column: str, models_table: str) -> str:
    """Build the ``predictions`` CTE (id, model_id, prediction). Requires WITH RECURSIVE for the tree traversal."""
    return f"""{model_inputs_cte(source_table, id_column, models_table)},
tree_nodes AS (SELECT model_id, unnest(nodes, recursive := true) FROM {models_table}),
walk AS (
    SELECT id, model_id, tree, node FROM inputs JOIN tree_nodes USING (model_id) WHERE node = 0
    UNION ALL
    SELECT id, model_id, tree, CASE WHEN scaled[feature + 1] < threshold THEN left_node ELSE right_node END
    FROM walk JOIN tree_nodes USING (model_id, tree, node) JOIN inputs USING (id, model_id) WHERE feature IS NOT NULL),
leaves AS (
    SELECT id, model_id, sum(leaf_value) AS total
    FROM walk JOIN tree_nodes USING (model_id, tree, node) WHERE feature IS NULL GROUP BY ALL),
predictions AS (
    SELECT id, model_id, intercept + list_dot_product(weights, scaled) + coalesce(total, 0) AS prediction
    FROM inputs LEFT JOIN leaves USING (id, model_id))"""


CLASSIFIED_RESPONSES = """
parsed AS (
    SELECT DISTINCT *, CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body END END AS doc
    FROM api_responses),
verdicts AS (
    SELECT *, coalesce(CASE api
        WHEN 'sale' THEN (doc ->> '$.status') = '200' AND (doc ->> '$.data.total') IS NOT NULL
        WHEN 'sold' THEN (doc ->> '$.returned_rows')::BIGINT > 0 END, false) AS valid
    FROM parsed),
judged AS (
    SELECT * EXCLUDE (body, doc), doc IS NULL AS malformed,
        CASE WHEN valid THEN (doc ->> if(api = 'sale', '$.data.total', '$.meta.matching_rows'))::BIGINT END AS total,
        CASE WHEN valid AND api = 'sale' THEN json_extract(doc, '$.data.results[*]')
            WHEN valid THEN json_extract(doc, '$.properties[*]') END AS items
    FROM verdicts)"""

PAGES = f"""{CLASSIFIED_RESPONSES},
received AS (
    SELECT * FROM judged WHERE valid
    QUALIFY row_number() OVER (PARTITION BY api, state_code, city, page_offset ORDER BY response_id DESC) = 1),
planned AS (
    SELECT api, state_code, city, total, unnest(range(0, greatest(coalesce(total, 1), 1), 200)) AS page_offset
    FROM received WHERE page_offset = 0),
planned_pages AS (
    SELECT planned.*, response_id, items FROM planned LEFT JOIN received USING (api, state_code, city, page_offset))"""

_LISTING_NUMERIC_PATHS = {
    "year_built": "'$.year_built'",
    "baths_full": "'$.baths_full'",
    "baths_half": "'$.baths_half'",
    "lot_size": "'$.lot_size.size'",
    "building_size": "'$.building_size.size'",
    "beds": "'$.beds'",
    "lon": "'$.address.lon'",
    "lat": "'$.address.lat'",
    "price": "if(api = 'sale', '$.list_price', '$.price')",
}

# Must follow CLASSIFIED_RESPONSES or PAGES in the WITH clause.
FLAT_LISTINGS = f"""
listed AS (
    SELECT response_id, api, (generate_subscripts(items, 1) - 1)::INT AS slot, unnest(items) AS item FROM judged),
flat_listings AS (
    SELECT response_id, slot, api, TRY_CAST(item ->> '$.property_id' AS BIGINT) AS property_id,
        item ->> '$.prop_type' AS prop_type,
        {", ".join(f"{number(f'(item ->> {path})')} AS {name}" for name, path in _LISTING_NUMERIC_PATHS.items())},
        item ->> '$.address.state_code' AS state_code, item ->> '$.address.city' AS city,
        CASE WHEN json_type(item, '$.tags') = 'ARRAY' THEN item ->> '$.tags[*]' END AS tags
    FROM listed)"""
