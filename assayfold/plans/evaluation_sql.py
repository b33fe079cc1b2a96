"""DuckDB SQL reference implementations of the evaluation queries."""

from assayfold.plans.terms_sql import METRIC_NAMES, metrics

VAL_PREDICTIONS = """(
SELECT DISTINCT run_id, fold, epoch, mol_id, pic50_true AS y, logits[1]::DOUBLE AS p
FROM val_predictions)"""

_USABLE_PREDICTIONS = (
    f"(SELECT * FROM {VAL_PREDICTIONS} WHERE isfinite(y) AND p IS NOT NULL)"
)

EPOCH_METRICS = f"SELECT * FROM {metrics(_USABLE_PREDICTIONS, 'run_id, fold, epoch')}"

BEST_EPOCH_FOLD_METRICS = f"""
SELECT run_id, fold, epoch AS best_epoch,
    count(*) OVER (PARTITION BY run_id, fold)::INT AS n_epochs, n_rows, {METRIC_NAMES}
FROM ({EPOCH_METRICS})
QUALIFY row_number() OVER (PARTITION BY run_id, fold
    ORDER BY isnan(score), round(score, 9) DESC, if(isnan(score), -epoch, epoch)) = 1"""

_AT_BEST_EPOCH = f"""(
SELECT used.*, score FROM {_USABLE_PREDICTIONS} used JOIN ({BEST_EPOCH_FOLD_METRICS}) USING (run_id, fold)
WHERE epoch = best_epoch)"""

OOF_ASSEMBLE = f"""
WITH members AS (
    SELECT run_id, mol_id, max(y) FILTER (isfinite(y)) AS pic50_true FROM {VAL_PREDICTIONS} GROUP BY ALL),
winners AS (
    SELECT * FROM {_AT_BEST_EPOCH} QUALIFY fold = max(fold) OVER (PARTITION BY run_id, mol_id))
SELECT run_id, mol_id, smiles, winners.fold, pic50_true, coalesce(p, 0) AS pic50_oof,
    p IS NOT NULL AS covered
FROM members LEFT JOIN winners USING (run_id, mol_id) LEFT JOIN molecules USING (mol_id)"""

OOF_COVERAGE_CHECK = f"""
WITH folds AS (
    SELECT run_id, count(DISTINCT mol_id) * count(DISTINCT epoch) - count(*) AS absent,
        count(*) - count(*) FILTER (isfinite(y) AND isfinite(p)) AS unusable
    FROM {VAL_PREDICTIONS} GROUP BY run_id, fold),
members AS (SELECT run_id, count(DISTINCT fold) AS n FROM {VAL_PREDICTIONS} GROUP BY run_id, mol_id)
SELECT run_id, n_folds, n_molecules, n_multi_fold, n_absent, n_unusable,
    n_multi_fold + n_absent + n_unusable = 0 AS complete
FROM (
    SELECT run_id, count(*)::INT AS n_folds, sum(absent)::BIGINT AS n_absent,
        sum(unusable)::BIGINT AS n_unusable
    FROM folds GROUP BY run_id)
JOIN (
    SELECT run_id, count(*) AS n_molecules, count(*) FILTER (n > 1) AS n_multi_fold
    FROM members GROUP BY run_id) USING (run_id)"""

RUN_LEADERBOARD = f"""
WITH pool AS (SELECT * FROM {_AT_BEST_EPOCH} WHERE NOT isnan(score)),
runs AS (
    SELECT run_id, count(*)::INT AS n_folds, avg(score) AS mean_fold_score,
        min(score) AS min_fold_score
    FROM ({BEST_EPOCH_FOLD_METRICS}) WHERE NOT isnan(score) GROUP BY run_id)
SELECT runs.*, n_rows, score AS pooled_score, rmse AS pooled_rmse,
    rank() OVER (ORDER BY round(score, 9) DESC) AS place
FROM runs JOIN {metrics("pool", "run_id")} USING (run_id)"""

OOF_ERROR_BY_SERIES = f"""
SELECT coalesce(series, 'NONE') AS series, count(*) AS n_rows,
    count(DISTINCT mol_id) AS n_molecules, count(DISTINCT run_id) AS n_runs,
    avg(pic50_oof - pic50_true) AS mean_error, avg(abs(pic50_oof - pic50_true)) AS mae,
    sqrt(avg((pic50_oof - pic50_true) ** 2)) AS rmse
FROM ({OOF_ASSEMBLE}) LEFT JOIN molecules USING (mol_id)
WHERE covered AND isfinite(pic50_oof) GROUP BY ALL"""

CUSTOM_METRIC_CALLBACK = f"""
WITH ranked AS (
    SELECT *,
        rank() OVER (PARTITION BY run_id, fold, epoch ORDER BY p)
            + (count(*) OVER (PARTITION BY run_id, fold, epoch, p) - 1) / 2 AS p_rank,
        rank() OVER (PARTITION BY run_id, fold, epoch ORDER BY y)
            + (count(*) OVER (PARTITION BY run_id, fold, epoch, y) - 1) / 2 AS y_rank
    FROM {VAL_PREDICTIONS} WHERE isfinite(y) AND isfinite(p))
SELECT run_id, fold, epoch, count(*) AS n_rows,
    if(min(p) = max(p) OR min(y) = max(y), 0, corr(p_rank, y_rank)) AS spearman,
    median(abs(p - y)) AS median_abs_error
FROM ranked GROUP BY ALL"""
