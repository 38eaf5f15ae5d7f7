"""DuckDB SQL equivalents of the jobs in :mod:`hearthmark.plans.tuning` that can be expressed in SQL."""

from hearthmark.plans.common_sql import finite_or_null

_TRIALS = """
trials AS (
    SELECT DISTINCT trial_id, study_id, family, params,
        CASE WHEN len(fold_rmse) = 5 AND len(list_filter(fold_rmse, lambda x: isfinite(x))) = 5
            THEN list_avg(fold_rmse) END AS mean_error
    FROM tuning_trials)"""

_EFFECTIVE_PARAM_VALUE = (
    "if(p.param IN ('max_depth', 'depth', 'n_neighbors'), trunc(p.setting), p.setting)"
)

BEST_TRIALS = f"""
WITH {_TRIALS},
studies AS (SELECT study_id, count(*) AS trials, count(mean_error) AS finished FROM trials GROUP BY study_id),
winners AS (
    SELECT study_id, trial_id, family, -pow(round(mean_error, 9), 2) AS target, list_sort(params) AS params
    FROM trials WHERE mean_error IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY study_id ORDER BY target DESC, trial_id) = 1)
SELECT study_id, trials, finished, trial_id, family, target, list_transform(params, lambda p: p.param) AS param_names,
    list_transform(params, lambda p: {finite_or_null(_EFFECTIVE_PARAM_VALUE)}) AS settings
FROM studies LEFT JOIN winners USING (study_id)"""

SEARCH_PROGRESS = f"""
WITH {_TRIALS},
ordered AS (SELECT *, lag(trial_id) OVER (PARTITION BY study_id ORDER BY trial_id) AS previous FROM trials),
settings AS (SELECT * FROM (SELECT trial_id, unnest(params, recursive := true) FROM trials) WHERE isfinite(setting)),
steps AS (
    SELECT o.trial_id, sqrt(sum(pow(a.setting - b.setting, 2))) AS step_size
    FROM ordered AS o JOIN settings AS a USING (trial_id)
    JOIN settings AS b ON b.trial_id = o.previous AND b.param = a.param GROUP BY o.trial_id)
SELECT trial_id, study_id, -pow(mean_error, 2) AS target, max(-pow(mean_error, 2)) OVER study AS best_target, step_size,
    coalesce(min(step_size) OVER (study ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) < 0.01, false) AS after_stop
FROM ordered LEFT JOIN steps USING (trial_id)
WINDOW study AS (PARTITION BY study_id ORDER BY trial_id)"""
