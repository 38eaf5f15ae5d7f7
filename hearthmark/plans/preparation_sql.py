"""DuckDB SQL equivalents of the jobs in :mod:`hearthmark.plans.preparation`."""

from hearthmark.plans.common_sql import (
    FEATURED_HOMES,
    SCALED_HOMES,
    SPLIT_HOMES,
    format_each,
)
from hearthmark.schemas import FEATURES

ENGINEERED_FEATURES = f"WITH {FEATURED_HOMES} SELECT row_id, state_code, {format_each('{0}', FEATURES)}, label FROM featured"

STRATIFIED_SPLIT = f"WITH {SPLIT_HOMES} SELECT row_id, state_code, split, state_homes < 2 AS too_small FROM split_homes"

CONTIGUOUS_FOLDS = f"""
WITH {SPLIT_HOMES}
SELECT row_id, split, (ntile(5) OVER (PARTITION BY split ORDER BY row_id) - 1)::INT AS fold FROM split_homes"""

PREPARATION_STATE = f"""
WITH {FEATURED_HOMES},
cells AS (
    SELECT unnest([{format_each("'{0}'", FEATURES)}]) AS feature, unnest([{format_each("{0}", FEATURES)}]) AS cell
    FROM featured WHERE split = 'train'),
means AS (SELECT *, coalesce(avg(cell) OVER (PARTITION BY feature), 0) AS fill_value FROM cells)
SELECT feature, count(*) - count(cell) AS missing, min(fill_value) AS fill_value,
    CASE WHEN min(cell) < max(cell) THEN stddev_pop(coalesce(cell, fill_value)) ELSE 1 END AS scale
FROM means GROUP BY feature"""

SCALED_FEATURES = f"WITH {SCALED_HOMES} SELECT * FROM scaled"
