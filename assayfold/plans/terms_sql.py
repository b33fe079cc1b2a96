"""Shared DuckDB SQL fragments for missing values, number parsing, SMILES validation and metrics."""

_ATOM_PATTERN = r"(Cl|Br|[BCNOPSFIbcnops]|\[[A-Za-z0-9@+\-]+\])"
_BOND_PATTERN = r"[-=#:/\\]"
_RING_PATTERN = r"(%[0-9][0-9]|[0-9])"

METRIC_NAMES = "score, a_nrmse, b_r2, rmse_ic50, rmse, mae, r2"


def missing(column: str) -> str:
    """Build a predicate that is true for nulls and missing-value markers."""
    return f"""coalesce({column}, '') IN (
        '', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>',
        '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')"""


def number(column: str) -> str:
    """Build an expression that parses a string as a double, yielding null if it is not numeric."""
    return rf"""CASE WHEN regexp_full_match(lower({column}),
            '[ \t]*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|inf|infinity)[ \t]*')
        THEN trim({column}, ' ' || chr(9))::DOUBLE END"""


def to_pic50(ic50_nm: str) -> str:
    """Build an expression that converts IC50 in nM to pIC50."""
    return f"CASE WHEN {ic50_nm} IS NOT NULL THEN 9 - log10(greatest({ic50_nm}, 1e-10)) END"


def tokens(structure: str) -> str:
    """Build an expression that tokenizes a valid SMILES structure."""
    return f"regexp_extract_all({structure}, '{_ATOM_PATTERN}|{_RING_PATTERN}|.')"


def atoms(structure: str) -> str:
    """Build an expression that extracts the atoms from a valid SMILES structure."""
    return f"regexp_extract_all({structure}, '{_ATOM_PATTERN}')"


def with_structure(table: str) -> str:
    """Build a subquery that adds a ``structure`` column, which is null for invalid SMILES."""
    return rf"""(
    SELECT * EXCLUDE (word, marks, rings), CASE WHEN
        regexp_full_match(word,
            '{_ATOM_PATTERN}({_BOND_PATTERN}?({_ATOM_PATTERN}|{_RING_PATTERN})|\({_BOND_PATTERN}?{_ATOM_PATTERN}|\)|\.{_ATOM_PATTERN})*')
        AND list_reduce(
            list_prepend(0, list_transform(marks, lambda mark: if(mark = '(', 1, -1))),
            lambda depth, step: if(depth < 0, depth, depth + step)) = 0
        AND len(rings) % 2 = 0
        AND list_filter(rings, lambda ring, i: i % 2 = 0)
            = list_filter(rings, lambda ring, i: i % 2 = 1)
        THEN word END AS structure
    FROM (
        SELECT *, regexp_extract(smiles, '^[ \t]*([^ \t]*)', 1) AS word,
            regexp_extract_all(word, '[()]') AS marks,
            list_sort(regexp_extract_all(
                regexp_replace(word, '\[[^\]]*\]', '', 'g'), '{_RING_PATTERN}')) AS rings
        FROM {table}))"""


def metrics(predictions: str, group_keys: str) -> str:
    """Build a subquery for ``n_rows`` and the seven regression metrics per group.

    The input must have a prediction column ``p`` and a label column ``y``.
    """
    return f"""(
    WITH pairs AS (SELECT {group_keys}, y, if(isfinite(p), p, NULL) AS p FROM {predictions}),
    sums AS (
        SELECT {group_keys}, count(*) AS n_rows, count(p) < count(*) AS broken,
            min(y) = max(y) AS flat, min(p) = max(p) AS flat_predictions,
            sqrt(avg((pow(10, 9 - p) - pow(10, 9 - y)) ** 2)) AS ic50_error,
            max(pow(10, 9 - y)) - min(pow(10, 9 - y)) AS ic50_range,
            corr(p, y) AS pearson, sum((p - y) ** 2) AS residual, avg(abs(p - y)) AS absolute,
            var_pop(y) * count(*) AS total
        FROM pairs GROUP BY ALL),
    parts AS (
        SELECT *, if(broken, 'NaN'::DOUBLE, ic50_error) AS rmse_ic50,
            rmse_ic50 / if(ic50_range > 1e-12, ic50_range, 1) AS a_nrmse,
            if(broken OR flat OR flat_predictions, 0, pearson ** 2) AS b_r2,
            if(broken, 'NaN'::DOUBLE, sqrt(residual / n_rows)) AS rmse,
            if(broken, 'NaN'::DOUBLE, absolute) AS mae,
            CASE WHEN flat THEN 0 WHEN broken THEN 'NaN'::DOUBLE ELSE 1 - residual / total END
                AS r2,
            if(broken, 'NaN'::DOUBLE, 0.4 * (1 - least(a_nrmse, 1)) + 0.6 * b_r2) AS score
        FROM sums)
    SELECT {group_keys}, n_rows, {METRIC_NAMES} FROM parts)"""
