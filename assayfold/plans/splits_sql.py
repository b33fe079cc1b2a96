"""DuckDB SQL equivalents of the binning, split and encoding queries."""

from assayfold.plans.terms_sql import tokens, with_structure

LABEL_QUANTILE_EDGES = """
WITH sorted AS (
    SELECT list(pic50 ORDER BY pic50) AS labels, count(*) AS n, least(10, count(*)) AS q
    FROM molecules WHERE isfinite(pic50) HAVING count(*) > 0),
edges AS (
    SELECT (n - 1) * i // q + 1 AS low, ((n - 1) * i % q) / q AS part,
        round(labels[low] + part * (labels[least(low + 1, n)] - labels[low]), 9) AS edge
    FROM sorted, range(11) AS steps(i) WHERE i <= q)
SELECT (row_number() OVER (ORDER BY edge) - 1)::INT AS edge_no, edge, count(*)::INT AS n_merged
FROM edges GROUP BY edge"""

_BINNED = f"""(
WITH edges AS ({LABEL_QUANTILE_EDGES})
SELECT mol_id, pic50, coalesce(series, 'NONE') AS series, fold,
    greatest((SELECT count(*) FROM edges WHERE edge < round(pic50, 9)) - 1, 0)::INT AS bin
FROM molecules WHERE isfinite(pic50))"""

LABEL_QUANTILE_BINS = f"SELECT mol_id, pic50, bin FROM {_BINNED}"

SERIES_BIN_COUNTS = f"""
WITH binned AS {_BINNED},
bins AS (SELECT unnest(range(max(bin) + 1))::INT AS bin FROM binned),
cells AS (
    SELECT series, bin, count(mol_id) AS n
    FROM (SELECT DISTINCT series, bins.bin FROM binned, bins) LEFT JOIN binned USING (series, bin)
    GROUP BY ALL)
SELECT series, sum(n)::BIGINT AS n_molecules, list(n ORDER BY bin) AS bin_counts,
    first(bin ORDER BY n DESC, bin) AS main_bin,
    5 * sum(n) > (SELECT count(*) FROM binned) AS oversized
FROM cells GROUP BY series"""

FOLD_TRAIN_VAL_SETS = """
WITH used AS (SELECT * FROM molecules WHERE isfinite(pic50) AND fold IS NOT NULL)
SELECT folds.fold, if(used.fold = folds.fold, 'val', 'train') AS split, count(*) AS n_molecules,
    count(DISTINCT coalesce(series, 'NONE')) AS n_series, avg(pic50) AS mean_pic50,
    min(pic50) AS min_pic50, max(pic50) AS max_pic50
FROM used, (SELECT DISTINCT fold FROM used) AS folds GROUP BY ALL"""

FOLD_BALANCE_REPORT = f"""
WITH used AS (SELECT * FROM {_BINNED} WHERE fold IS NOT NULL),
grid AS (SELECT * FROM (SELECT DISTINCT fold FROM used), (SELECT DISTINCT bin FROM used)),
cells AS (
    SELECT fold, bin, count(mol_id) AS n FROM grid LEFT JOIN used USING (fold, bin) GROUP BY ALL)
SELECT fold, bin, n AS n_molecules, n / sum(n) OVER (PARTITION BY bin) AS bin_share,
    n / sum(n) OVER (PARTITION BY fold) AS fold_share,
    bin_share * (SELECT count(DISTINCT fold) FROM used) AS ratio
FROM cells"""

ENCODE_TRAINING_ROWS = f"""
WITH sequences AS (
    SELECT mol_id, pic50, ['[CLS]'] || {tokens("structure")}[1:254] || ['[SEP]'] AS sequence
    FROM {with_structure("molecules")} WHERE structure IS NOT NULL AND isfinite(pic50)),
places AS (
    SELECT mol_id, pic50, place, coalesce(sequence[place], '[PAD]') AS token,
        (place <= len(sequence))::INT AS attends
    FROM sequences, range(1, 257) AS steps(place))
SELECT mol_id,
    list(coalesce(token_id, (SELECT token_id FROM vocab WHERE token = '[UNK]')) ORDER BY place)
        AS input_ids,
    list(attends ORDER BY place) AS attention_mask, any_value(pic50)::FLOAT AS labels
FROM places LEFT JOIN vocab USING (token) GROUP BY mol_id"""
