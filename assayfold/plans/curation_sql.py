"""DuckDB SQL reference implementations of the curation queries."""

from assayfold.plans.terms_sql import missing, number, to_pic50, with_structure

PARSED_ASSAYS = f"""(
SELECT *, {number("pic50")} AS label,
    coalesce(structure IS NOT NULL AND label BETWEEN 6 AND 10, false) AS kept
FROM {with_structure("assays")})"""

ACTIVITY_PARSE_CONVERT = f"""
SELECT assay_id, {number("pic50")} AS pic50_value, {number("ic50_nm")} AS ic50_value,
    {to_pic50("ic50_value")} AS pic50_from_ic50, pow(10, 9 - pic50_value) AS ic50_from_pic50
FROM assays"""

ASSAY_QUARANTINE = f"""
SELECT assay_id,
    CASE WHEN {missing("smiles")} THEN 'missing_smiles'
        WHEN {missing("pic50")} THEN 'missing_label'
        WHEN label IS NULL THEN 'not_a_number'
        WHEN structure IS NULL THEN 'invalid_structure'
        WHEN label < 6 THEN 'below_range'
        ELSE 'above_range' END AS reason,
    count(*) AS n_copies, smiles, pic50
FROM {PARSED_ASSAYS} WHERE NOT kept GROUP BY ALL"""

CURATION_FUNNEL = f"""
WITH labs AS (SELECT * REPLACE (coalesce(lab, 'NONE') AS lab) FROM {PARSED_ASSAYS})
SELECT coalesce(lab, 'ALL') AS lab, grouping(lab) = 1 AS is_total, count(*) AS n_rows,
    count(label) FILTER (NOT {missing("smiles")}) AS n_complete,
    count(label) FILTER (structure IS NOT NULL) AS n_valid,
    count(*) FILTER (kept) AS n_in_range,
    count(DISTINCT structure) FILTER (kept) AS n_structures
FROM labs GROUP BY ROLLUP (labs.lab)"""

REPLICATE_SUMMARY = f"""
SELECT structure, count(*) AS n_rows, count(DISTINCT lab) AS n_labs, min(label) AS min_pic50,
    quantile_cont(label, 0.25) AS q1, median(label) AS median_pic50,
    quantile_cont(label, 0.75) AS q3, max(label) AS max_pic50
FROM {PARSED_ASSAYS} WHERE kept GROUP BY structure"""

ACTIVITY_COLUMN_CONFLICTS = f"""
WITH cells AS (
    SELECT coalesce(lab, 'NONE') AS lab, {number("pic50")} AS p, {number("ic50_nm")} AS c,
        coalesce(isfinite(p), false) AS has_p, coalesce(isfinite(c), false) AS has_c,
        CASE WHEN has_p AND has_c THEN round(abs(p - {to_pic50("c")}), 9) END AS gap
    FROM assays)
SELECT lab, count(*) FILTER (has_p AND has_c) AS n_both,
    count(*) FILTER (has_p AND NOT has_c) AS n_only_pic50,
    count(*) FILTER (has_c AND NOT has_p) AS n_only_ic50,
    count(*) FILTER (NOT has_p AND NOT has_c) AS n_neither,
    count(*) FILTER (gap > 0.1) AS n_conflicts, max(gap) AS max_gap
FROM cells GROUP BY lab"""

CUSTOM_KEY_MEDIANS = f"""
WITH pieces AS (
    SELECT structure, label, string_split(structure, '.') AS parts,
        list_max(list_transform(parts, lambda part: length(part))) AS longest
    FROM {PARSED_ASSAYS} WHERE kept)
SELECT list_min(list_filter(parts, lambda part: length(part) = longest)) AS parent,
    median(label) AS pic50, count(*) AS n_rows, count(DISTINCT structure) AS n_structures
FROM pieces GROUP BY parent"""

CURATED_UPSERT = f"""
SELECT structure, median(label) AS pic50, count(*) AS n_assays,
    min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM (SELECT DISTINCT * FROM {PARSED_ASSAYS}) WHERE kept GROUP BY structure"""
