"""DuckDB SQL equivalents of the jobs in :mod:`hearthmark.plans.evaluation` that can be expressed in SQL."""

from hearthmark.plans.common_sql import (
    CHAMPION,
    HOMES,
    finite_or_null,
    model_predictions_cte,
    to_utc,
)

_ERRORS = "errors AS (SELECT *, label - prediction AS miss FROM predictions JOIN homes ON id = row_id)"
CHAMPION_ERRORS = f"{HOMES}, {CHAMPION}, {model_predictions_cte('homes', 'row_id', 'champion')}, {_ERRORS}"

_METRICS = """
    count(*) AS homes, avg(miss * miss) AS mse, avg(abs(miss)) AS mae, median(abs(miss)) AS median_abs_error,
    max(abs(miss)) AS max_error,
    CASE WHEN min(price) < max(price) THEN 1 - avg(miss * miss) / var_pop(label) END AS r2,
    CASE WHEN min(price) < max(price) THEN 1 - var_pop(miss) / var_pop(label) END AS explained_variance"""

STATE_SCORES = f"WITH RECURSIVE {CHAMPION_ERRORS} SELECT state_code, {_METRICS} FROM errors GROUP BY state_code"

LARGEST_ERRORS = f"""
WITH RECURSIVE {CHAMPION_ERRORS}
SELECT state_code,
    (row_number() OVER (PARTITION BY state_code ORDER BY round(abs(miss), 9) DESC, row_id))::INT AS place,
    row_id, price, miss AS residual
FROM errors QUALIFY place <= 10"""

SAVED_MODEL_SCORES = f"""
WITH RECURSIVE {HOMES}, {CHAMPION}, {model_predictions_cte("homes", "row_id", "model_versions")}, {_ERRORS},
scores AS (SELECT model_id, {_METRICS} FROM errors GROUP BY model_id)
SELECT model_id,
    coalesce(mse < max(mse) FILTER (model_id IN (SELECT model_id FROM champion)) OVER (), false) AS beats_champion,
    * EXCLUDE (model_id)
FROM scores"""

PROMOTION_HISTORY = f"""
WITH scored AS (
    SELECT model_id, family, {to_utc("trained_at")} AS trained_at, {finite_or_null("test_mse")} AS score FROM model_versions),
contests AS (
    SELECT *, coalesce(score < coalesce(min(score) OVER earlier, 'infinity'), false) AS promoted FROM scored
    WINDOW earlier AS (ORDER BY trained_at, model_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
history AS (
    SELECT *, lag(if(promoted, model_id, NULL) IGNORE NULLS) OVER in_time AS challenged_id,
        lead(if(promoted, trained_at, NULL) IGNORE NULLS) OVER in_time AS next_promotion
    FROM contests WINDOW in_time AS (ORDER BY trained_at, model_id))
SELECT model_id, family || '_' || strftime(trained_at, '%Y_%m_%d_%H_%M_%S') AS version_name,
    CASE WHEN NOT promoted THEN 'rejected' WHEN next_promotion IS NULL THEN 'current' ELSE 'archived' END AS status,
    challenged_id, if(promoted, next_promotion, NULL) AS archived_at
FROM history"""
