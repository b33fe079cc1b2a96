"""DuckDB SQL reference implementation of the atom count baseline."""

from assayfold.plans.terms_sql import atoms, with_structure

SIZE_BASELINE_CV = f"""
WITH used AS (
    SELECT fold, len({atoms("structure")}) AS x, pic50 AS y FROM {with_structure("molecules")}
    WHERE structure IS NOT NULL AND isfinite(pic50) AND fold IS NOT NULL),
lines AS (
    SELECT folds.fold, count(*) AS n_train, if(min(x) = max(x), 0, regr_slope(y, x)) AS slope,
        avg(y) - slope * avg(x) AS intercept
    FROM (SELECT DISTINCT fold FROM used) AS folds JOIN used ON used.fold <> folds.fold
    GROUP BY folds.fold)
SELECT fold, n_train, count(*) AS n_val, slope, intercept,
    sqrt(avg((slope * x + intercept - y) ** 2)) AS rmse, avg(abs(slope * x + intercept - y)) AS mae
FROM used JOIN lines USING (fold) GROUP BY ALL"""
