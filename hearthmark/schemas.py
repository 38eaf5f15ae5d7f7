"""Input table schemas, and the names and order of the model features."""

TABLE_SCHEMAS = {
    "listings": """
        row_id BIGINT, property_id BIGINT, prop_type STRING, year_built DOUBLE, baths_full DOUBLE, baths_half DOUBLE,
        lot_size DOUBLE, building_size DOUBLE, beds DOUBLE, lon DOUBLE, lat DOUBLE, price DOUBLE, state_code STRING,
        city STRING, address_line STRING, sold_on DATE, last_update TIMESTAMP, tags ARRAY<STRING>, remarks STRING""",
    "offers": """
        offer_id BIGINT, property_id BIGINT, prop_type STRING, year_built DOUBLE, baths_full DOUBLE, baths_half DOUBLE,
        lot_size STRUCT<size: DOUBLE, units: STRING>, building_size STRUCT<size: DOUBLE, units: STRING>, beds DOUBLE,
        address STRUCT<line: STRING, city: STRING, state_code: STRING, lon: DOUBLE, lat: DOUBLE>,
        list_price DOUBLE, tags ARRAY<STRING>, collected_at TIMESTAMP""",
    "sale_history": """
        sale_id BIGINT, property_id BIGINT, prop_type STRING, state_code STRING, sold_on DATE, price DOUBLE""",
    "api_responses": """
        response_id BIGINT, api STRING, state_code STRING, city STRING, page_offset INT, fetched_at TIMESTAMP,
        requests_remaining INT, body STRING""",
    "landed_objects": "object_path STRING, modified_at TIMESTAMP, gz_bytes BINARY",
    "city_log": "line_no BIGINT, city STRING, state_code STRING, sale_modified STRING, sold_modified STRING",
    "missed_log": "state_code STRING, city STRING, page_offset INT, collected INT",
    "model_versions": """
        model_id BIGINT, family STRING, trained_at TIMESTAMP, test_mse DOUBLE, state_codes ARRAY<STRING>,
        fill_values ARRAY<DOUBLE>, centers ARRAY<DOUBLE>, scales ARRAY<DOUBLE>, intercept DOUBLE, weights ARRAY<DOUBLE>,
        nodes ARRAY<STRUCT<
            tree: INT, node: INT, feature: INT, threshold: DOUBLE, left_node: INT, right_node: INT, leaf_value: DOUBLE
        >>""",
    "tuning_trials": """
        trial_id BIGINT, study_id BIGINT, family STRING, params ARRAY<STRUCT<param: STRING, setting: DOUBLE>>,
        fold_rmse ARRAY<DOUBLE>, finished_at TIMESTAMP""",
    "app_users": "user_id BIGINT, username STRING, email STRING, password_hash STRING",
    "account_forms": """
        form_id BIGINT, kind STRING, user_id BIGINT, username STRING, email STRING, submitted_at TIMESTAMP""",
    "city_searches": "search_id BIGINT, city STRING, state_code STRING, date_searched TIMESTAMP, user_id BIGINT",
    "valuation_requests": "request_id BIGINT, address STRING, date_searched TIMESTAMP, user_id BIGINT",
}

# The only property type whose price is modelled.
HOUSE_TYPE = "single_family"

MEASURES = (
    "year_built",
    "baths_full",
    "baths_half",
    "lot_size",
    "building_size",
    "beds",
    "lon",
    "lat",
)
PRICE_RATIOS = ("price_per_sqft", "price_per_lot")
FEATURES = (*MEASURES, *PRICE_RATIOS, "total_rooms", "state_encoding")

# The ratios are derived from the price, so they are excluded from the model inputs to avoid target leakage.
MODEL_INPUTS = tuple(name for name in FEATURES if name not in PRICE_RATIOS)

# Random seed and number of cross-validation folds used throughout the library.
SEED = 42
NUM_FOLDS = 5
