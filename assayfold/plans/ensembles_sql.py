"""DuckDB SQL reference implementations of the ensemble queries."""

from assayfold.plans.curation_sql import REPLICATE_SUMMARY
from assayfold.plans.terms_sql import METRIC_NAMES, metrics, with_structure

LATEST_FOLD_PREDICTIONS = """(
SELECT run_id, cand_id, fold, pred::DOUBLE AS pred, scored_at FROM fold_predictions
WHERE isfinite(pred)
QUALIFY row_number() OVER (
    PARTITION BY run_id, cand_id, fold ORDER BY scored_at DESC, pred DESC) = 1)"""

SOFT_ENSEMBLE = f"""
SELECT run_id, cand_id, ext_id, count(pred)::INT AS n_folds, avg(pred) AS pic50,
    pow(10, 9 - avg(pred)) AS ic50_nm, max(pred) - min(pred) AS spread
FROM (SELECT DISTINCT run_id, cand_id FROM fold_predictions)
LEFT JOIN {LATEST_FOLD_PREDICTIONS} USING (run_id, cand_id) LEFT JOIN candidates USING (cand_id)
GROUP BY ALL"""

ENSEMBLE_GAPS = """
SELECT run_id, cand_id, fold, if(count(scored_at) = 0, 'absent', 'not_finite') AS reason,
    count(DISTINCT scored_at) AS n_attempts, max(scored_at) AS last_attempt_at
FROM (SELECT DISTINCT run_id, cand_id FROM fold_predictions)
JOIN (SELECT DISTINCT run_id, fold FROM fold_predictions) USING (run_id)
LEFT JOIN fold_predictions USING (run_id, cand_id, fold)
GROUP BY run_id, cand_id, fold HAVING count(*) FILTER (isfinite(pred)) = 0"""

FOLD_AGREEMENT = f"""
SELECT run_id, a.fold AS fold_a, b.fold AS fold_b, count(*) AS n_candidates,
    sqrt(avg((a.pred - b.pred) ** 2)) AS rmse, avg(abs(a.pred - b.pred)) AS mae,
    if(min(a.pred) = max(a.pred) OR min(b.pred) = max(b.pred), 0, corr(a.pred, b.pred) ** 2) AS b_r2
FROM {LATEST_FOLD_PREDICTIONS} a JOIN {LATEST_FOLD_PREDICTIONS} b USING (run_id, cand_id) WHERE a.fold < b.fold GROUP BY ALL"""

SUBMISSION_EVALUATE = f"""
WITH predicted AS (
    SELECT run_id, pic50 AS p, median_pic50 AS y
    FROM ({SOFT_ENSEMBLE}) LEFT JOIN {with_structure("candidates")} USING (cand_id)
    LEFT JOIN ({REPLICATE_SUMMARY}) USING (structure) WHERE pic50 IS NOT NULL),
labelled AS (SELECT * FROM predicted WHERE y IS NOT NULL)
SELECT run_id, n_predicted, n_rows AS n_labelled, {METRIC_NAMES}
FROM (SELECT run_id, count(*) AS n_predicted FROM predicted GROUP BY run_id)
JOIN {metrics("labelled", "run_id")} USING (run_id)"""

ENSEMBLE_GAIN = f"""
WITH errors AS (
    SELECT run_id, abs(avg(pred) - median_pic50) AS error, max(pred) - min(pred) AS spread,
        avg((pred - median_pic50) ** 2) AS single_squared_error
    FROM {LATEST_FOLD_PREDICTIONS} JOIN {with_structure("candidates")} USING (cand_id)
    JOIN ({REPLICATE_SUMMARY}) USING (structure) GROUP BY run_id, cand_id, median_pic50)
SELECT run_id, count(*) AS n_labelled, sqrt(avg(error ** 2)) AS ensemble_rmse,
    sqrt(avg(single_squared_error)) AS single_model_rmse,
    if(min(spread) = max(spread) OR min(error) = max(error), 0, corr(spread, error))
        AS spread_correlation
FROM errors GROUP BY run_id"""

SCORE_TABLE_UPSERT = f"""
WITH results AS (
    SELECT cand_id, run_id, count(*)::INT AS n_folds, avg(pred) AS pic50,
        pow(10, 9 - avg(pred)) AS ic50_nm, max(scored_at) AS scored_at
    FROM {LATEST_FOLD_PREDICTIONS} GROUP BY ALL)
SELECT *, count(*) OVER (PARTITION BY cand_id) AS n_runs FROM results
QUALIFY row_number() OVER (PARTITION BY cand_id ORDER BY scored_at DESC, run_id DESC) = 1"""
