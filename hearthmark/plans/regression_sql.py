"""Brute-force DuckDB SQL equivalents of the jobs in :mod:`hearthmark.plans.regression` that can be expressed in SQL."""

from hearthmark.plans.common_sql import SCALED_HOMES, format_each
from hearthmark.schemas import MODEL_INPUTS

NEIGHBOUR_PREDICTIONS = f"""
WITH {SCALED_HOMES},
pairs AS (
    SELECT q.row_id, p.row_id AS neighbour, p.label,
        sqrt({format_each("(q.{0} - p.{0}) * (q.{0} - p.{0})", MODEL_INPUTS, " + ")}) AS distance
    FROM scaled AS q, scaled AS p WHERE q.split = 'test' AND p.split = 'train'),
nearest AS (
    SELECT * FROM pairs QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY distance, neighbour) <= 5)
SELECT row_id, avg(label) AS uniform_prediction,
    coalesce(avg(label) FILTER (distance = 0), sum(label / distance) / sum(1 / distance)) AS weighted_prediction
FROM nearest GROUP BY row_id"""
