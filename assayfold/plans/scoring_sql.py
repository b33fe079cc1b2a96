"""DuckDB SQL equivalents of the scoring queries."""

from assayfold.plans.runs_sql import MANIFEST_ENTRIES
from assayfold.plans.terms_sql import tokens, with_structure

CANDIDATES = f"""(
SELECT * REPLACE (coalesce(deck, 'NONE') AS deck) FROM {with_structure("candidates")})"""


def entries(release: str) -> str:
    """Build a subquery for the entries of the 'current' or 'previous' manifest."""
    path = f"models/{release}/manifest.json"
    return f"(SELECT * FROM {MANIFEST_ENTRIES} WHERE manifest_path = '{path}')"


def entry_predictions(table: str, release: str = "current") -> str:
    """Build a subquery for ``pred`` per distinct valid ``structure`` and ``entry_no``."""
    return f"""(
    WITH models AS (SELECT * FROM {entries(release)} JOIN checkpoints USING (ckpt_path)),
    vectors AS (SELECT entry_no, unnest(token_vectors, recursive := true) FROM models),
    sequences AS (
        SELECT structure, entry_no,
            unnest(['[CLS]'] || {tokens("structure")}[1:max_len - 2] || ['[SEP]']) AS token
        FROM (SELECT DISTINCT structure FROM {table} WHERE structure IS NOT NULL), models),
    counted AS (SELECT structure, entry_no, token, count(*) AS n FROM sequences GROUP BY ALL),
    means AS (
        SELECT structure, counted.entry_no, j, sum(n * coalesce(own.vec, unk.vec)[j]) / sum(n) AS m
        FROM counted
        LEFT JOIN vectors own ON own.entry_no = counted.entry_no AND own.token = counted.token
        JOIN vectors unk ON unk.entry_no = counted.entry_no AND unk.token = '[UNK]',
        range(1, 9) AS dimensions(j)
        GROUP BY ALL)
    SELECT structure, entry_no, any_value(bias) + sum(head[j] * tanh(m)) AS pred
    FROM means JOIN models USING (entry_no) GROUP BY ALL)"""


def ensemble_means(table: str, release: str = "current") -> str:
    """Build a subquery for the ensemble mean ``pic50`` per distinct valid ``structure``."""
    predictions = entry_predictions(table, release)
    return f"(SELECT structure, avg(pred) AS pic50 FROM {predictions} GROUP BY ALL)"


CANDIDATE_ROW_NUMBERS = """
SELECT cand_id, row_number() OVER (ORDER BY cand_id) - 1 AS row_no, smiles FROM candidates"""

FOLD_MODEL_SCORES = f"""
SELECT cand_id, entry_no, fold, pred
FROM (SELECT * FROM {CANDIDATES}, {entries("current")})
LEFT JOIN {entry_predictions(CANDIDATES)} USING (structure, entry_no)"""

TOP_CANDIDATES = f"""
SELECT deck,
    row_number() OVER (PARTITION BY deck ORDER BY round(pic50, 6) DESC, structure)::INT AS place,
    structure, min(cand_id) AS cand_id, count(*) AS n_candidates, pic50,
    pow(10, 9 - pic50) AS ic50_nm
FROM {CANDIDATES} JOIN {ensemble_means(CANDIDATES)} USING (structure)
GROUP BY deck, structure, pic50 QUALIFY place <= 20"""

RELEASE_COMPARISON = f"""
SELECT deck, count(*) AS n_scored, avg(earlier.pic50) AS mean_previous,
    avg(later.pic50) AS mean_current, avg(abs(later.pic50 - earlier.pic50)) AS mean_abs_shift,
    max(abs(later.pic50 - earlier.pic50)) AS max_abs_shift,
    count(*) FILTER (abs(later.pic50 - earlier.pic50) > 1) AS n_tenfold
FROM {CANDIDATES}
JOIN {ensemble_means(CANDIDATES, "previous")} earlier USING (structure)
JOIN {ensemble_means(CANDIDATES)} later USING (structure)
GROUP BY deck"""

SCORE_RESTART = f"""
SELECT deck, count(*) AS n_rows, count(pic50) AS n_scored, avg(pic50) AS mean_pic50,
    min(pow(10, 9 - pic50)) AS min_ic50_nm
FROM {CANDIDATES} LEFT JOIN {ensemble_means(CANDIDATES)} USING (structure) GROUP BY deck"""

TRUNCATION_REPORT = f"""
WITH sized AS (
    SELECT deck, len({tokens("structure")})::INT AS t FROM {CANDIDATES} WHERE structure IS NOT NULL)
SELECT deck, max_len, count(*) AS n_rows, max(t) AS longest,
    count(*) FILTER (t > max_len - 2) AS n_truncated,
    sum(greatest(t + 2 - max_len, 0))::BIGINT AS tokens_lost,
    sum(greatest(max_len - t - 2, 0))::BIGINT AS pad_tokens
FROM sized, (VALUES (64), (128), (256), (512)) AS limits(max_len) GROUP BY ALL"""

UNKNOWN_TOKEN_REPORT = f"""
SELECT token, count(*) AS n_occurrences, count(DISTINCT cand_id) AS n_candidates,
    count(DISTINCT structure) AS n_structures, min(cand_id) AS first_cand_id
FROM (SELECT cand_id, structure, unnest({tokens("structure")}) AS token FROM {CANDIDATES})
WHERE token NOT IN (SELECT token FROM vocab) GROUP BY token"""
