"""DuckDB SQL equivalents of the config, manifest and training log queries."""

from assayfold.plans.terms_sql import number

_STRING_DEFAULTS = {
    "dataset_path": "NULL",
    "model_name": "NULL",
    "output_root": "'./outputs'",
    "lr_scheduler_type": "'cosine_with_restarts'",
}
_INTEGER_DEFAULTS = {
    "seed": 42,
    "n_folds": 5,
    "max_len": 256,
    "train_batch_size": 32,
    "eval_batch_size": 64,
    "num_epochs": 10,
    "save_total_limit": 2,
}
_FLOAT_DEFAULTS = {"learning_rate": 2e-5, "weight_decay": 0.01, "warmup_ratio": 0.1}

_CONFIGS = r"""(
WITH split AS (SELECT run_id, regexp_split_to_array(yaml_text, '\r?\n') AS lines FROM run_configs),
bare AS (
    SELECT run_id, generate_subscripts(lines, 1) AS line_no,
        regexp_replace(unnest(lines), '(^|[ \t])#.*', '') AS line
    FROM split),
pairs AS (
    SELECT run_id, split_part(line, ':', 1) AS key,
        arg_max(trim(line[strpos(line, ':') + 1:], ' ' || chr(9)), line_no) AS raw
    FROM bare WHERE regexp_matches(line, '^\w+:([ \t]|$)') GROUP BY ALL),
settings AS (
    SELECT run_id, map(list(key), list(
        nullif(if(regexp_full_match(raw, '".*"|''.*'''), raw[2:-2], raw), ''))) AS config
    FROM pairs GROUP BY run_id)
SELECT run_id, job, config FROM run_configs LEFT JOIN settings USING (run_id))"""

_TYPED_COLUMNS = ", ".join(
    [
        f"coalesce(config['{key}'], {default}) AS {key}"
        for key, default in _STRING_DEFAULTS.items()
    ]
    + [
        f"nullif(regexp_extract(coalesce(config['{key}'], '{default}'), '^[0-9]{{1,9}}$'), '')"
        f"::INT AS {key}"
        for key, default in _INTEGER_DEFAULTS.items()
    ]
    + [
        number(f"coalesce(config['{key}'], '{default}')") + f" AS {key}"
        for key, default in _FLOAT_DEFAULTS.items()
    ]
)
_VALID_TYPES_CONDITION = " AND ".join(
    f"isfinite({key})" for key in [*_INTEGER_DEFAULTS, *_FLOAT_DEFAULTS]
)

TRAIN_CONFIG_RESOLVE = f"""
WITH typed AS (SELECT run_id, {_TYPED_COLUMNS} FROM {_CONFIGS} WHERE job = 'train'),
judged AS (
    SELECT run_id, CASE WHEN dataset_path IS NULL THEN 'no_dataset_path'
        WHEN {_VALID_TYPES_CONDITION} THEN 'ok' ELSE 'bad_value' END AS status
    FROM typed)
SELECT judged.*, typed.* EXCLUDE (run_id)
FROM judged LEFT JOIN typed ON judged.run_id = typed.run_id AND status = 'ok'"""

_RUNNABLE = f"(SELECT * FROM ({TRAIN_CONFIG_RESOLVE}) WHERE status = 'ok')"

_MANIFEST_DOCUMENTS = """(
SELECT manifest_path,
    CASE WHEN json_valid(json_text) AND regexp_matches(json_text, '^\\s*\\{') THEN json_text
        END AS document,
    document ->> 'model_name' AS model_name, document ->> 'submission_name' AS submission_name,
    coalesce((document ->> 'max_len')::INT, 256) AS max_len,
    json_extract(document, '$.folds[*]') AS folds
FROM manifests)"""

MANIFEST_ENTRIES = f"""(
SELECT manifest_path, max_len, entry_no::INT AS entry_no, n_entries,
    (entry ->> 'fold')::INT AS fold, (entry ->> 'best_epoch')::DOUBLE AS best_epoch,
    (entry ->> 'best_score')::DOUBLE AS best_score, entry ->> 'checkpoint' AS ckpt_path
FROM (
    SELECT *, len(folds) AS n_entries, generate_subscripts(folds, 1) AS entry_no,
        unnest(folds) AS entry
    FROM {_MANIFEST_DOCUMENTS}))"""

MANIFEST_VALIDATE = f"""
WITH faults AS (
    SELECT manifest_path, count(*) AS n, arg_min(
        if(coalesce(ckpt_path, '') = '', 'no_checkpoint', 'checkpoint_not_found'),
            entry_no) AS fault
    FROM {MANIFEST_ENTRIES}
    WHERE coalesce(ckpt_path, '') = '' OR ckpt_path NOT IN (SELECT ckpt_path FROM checkpoints)
    GROUP BY manifest_path)
SELECT manifest_path,
    CASE WHEN document IS NULL THEN 'bad_json' WHEN model_name IS NULL THEN 'no_model_name'
        WHEN len(folds) = 0 THEN 'no_folds' ELSE coalesce(fault, 'ok') END AS status,
    model_name, if(document IS NULL, NULL, max_len) AS max_len, len(folds)::INT AS n_entries,
    if(document IS NULL, NULL, coalesce(n, 0))::INT AS n_faulty
FROM {_MANIFEST_DOCUMENTS} LEFT JOIN faults USING (manifest_path)"""

SUBMIT_PREFLIGHT = f"""
WITH runs AS (
    SELECT run_id, config, config['manifest_path'] AS manifest_path
    FROM {_CONFIGS} WHERE job = 'submit'),
judged AS (
    SELECT run_id, manifest_path, config['submission_name'] AS own_name, submission_name,
        CASE WHEN manifest_path IS NULL THEN 'no_manifest_path'
            WHEN checked.status IS NULL THEN 'manifest_not_found'
            WHEN checked.status <> 'ok' THEN 'bad_manifest'
            WHEN config['test_csv_path'] IS NULL THEN 'no_test_path' ELSE 'ok' END AS status
    FROM runs LEFT JOIN ({MANIFEST_VALIDATE}) checked USING (manifest_path)
    LEFT JOIN {_MANIFEST_DOCUMENTS} USING (manifest_path))
SELECT run_id, manifest_path, status,
    CASE WHEN status = 'ok' THEN regexp_replace(manifest_path, '[^/]*$', '')
        || coalesce(own_name, submission_name, 'submission.csv') END AS submission_path,
    CASE WHEN status <> 'ok' THEN NULL WHEN own_name IS NOT NULL THEN 'config'
        WHEN submission_name IS NOT NULL THEN 'manifest' ELSE 'default' END AS name_from
FROM judged"""

SCORING_PLAN = f"""
SELECT run_id, entry_no, fold, best_epoch, nullif(best_score, '-Infinity'::DOUBLE) AS best_score,
    ckpt_path, max_len, 1 / n_entries AS weight
FROM ({SUBMIT_PREFLIGHT}) JOIN {MANIFEST_ENTRIES} USING (manifest_path) WHERE status = 'ok'"""

DEDUPLICATED_LOG = """(
SELECT DISTINCT *,
    coalesce(NOT isnan(eval_score) AND eval_score > '-Infinity'::DOUBLE, false) AS can_win
FROM train_log)"""

BEST_EVALUATIONS = f"""(
SELECT run_id, fold, seq, epoch, eval_score, ckpt_path FROM {DEDUPLICATED_LOG} WHERE can_win
QUALIFY row_number() OVER (PARTITION BY run_id, fold ORDER BY eval_score DESC, seq) = 1)"""

BEST_CHECKPOINT = f"""
WITH folds AS (
    SELECT run_id, fold, count(eval_score) AS n_evals,
        last(epoch ORDER BY seq) FILTER (eval_score IS NOT NULL) AS last_epoch
    FROM {DEDUPLICATED_LOG} GROUP BY ALL),
picked AS (
    SELECT *, coalesce(epoch, last_epoch) AS e, coalesce(abs(e - trunc(e)) < 1e-9, false) AS whole
    FROM folds LEFT JOIN {BEST_EVALUATIONS} USING (run_id, fold))
SELECT run_id, fold, n_evals, if(whole, trunc(e), e) AS best_epoch, whole AS whole_epoch,
    eval_score AS best_score, ckpt_path
FROM picked"""

FINISHED_RUN_ENTRIES = f"""
WITH closed AS (SELECT DISTINCT run_id, fold FROM train_log WHERE train_runtime IS NOT NULL)
SELECT run_id, fold, model_name, max_len, n_folds, best_epoch,
    if(isfinite(best_score), best_score, NULL) AS best_score, ckpt_path
FROM closed JOIN {_RUNNABLE} USING (run_id) JOIN ({BEST_CHECKPOINT}) USING (run_id, fold)
WHERE fold BETWEEN 1 AND n_folds QUALIFY count(*) OVER (PARTITION BY run_id) = n_folds"""

CHECKPOINT_RETENTION = f"""
WITH saved AS (
    SELECT run_id, fold, ckpt_path, max(seq) AS seq FROM train_log
    WHERE ckpt_path IS NOT NULL GROUP BY ALL),
marked AS (
    SELECT saved.*, saved.ckpt_path IS NOT DISTINCT FROM best.ckpt_path AS is_best,
        coalesce(save_total_limit, 2) AS keep_limit
    FROM saved JOIN ({BEST_CHECKPOINT}) best USING (run_id, fold)
    LEFT JOIN {_RUNNABLE} USING (run_id))
SELECT run_id, fold, ckpt_path,
    row_number() OVER (PARTITION BY run_id, fold ORDER BY seq DESC)::INT AS age_rank,
    is_best, keep_limit,
    is_best OR row_number() OVER (PARTITION BY run_id, fold ORDER BY is_best DESC, seq DESC)
        <= keep_limit AS keep
FROM marked"""

LEARNING_CURVES = f"""
WITH entries AS (
    SELECT *, count(eval_score) OVER earlier AS stretch,
        max(eval_score) FILTER (NOT isnan(eval_score)) OVER earlier AS best_before,
        can_win AND coalesce(eval_score > best_before, true) AS improved
    FROM {DEDUPLICATED_LOG}
    WINDOW earlier AS (
        PARTITION BY run_id, fold ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT run_id, fold, seq, epoch, eval_score,
    avg(loss) FILTER (isfinite(loss)) OVER (PARTITION BY run_id, fold, stretch) AS train_loss,
    improved,
    arg_max(eval_score, seq) FILTER (improved) OVER (PARTITION BY run_id, fold ORDER BY seq)
        AS best_so_far
FROM entries QUALIFY eval_score IS NOT NULL"""

RUN_RESUME_POINTS = f"""
WITH planned AS (
    SELECT run_id, unnest(range(1, n_folds + 1))::INT AS fold FROM {_RUNNABLE}
    WHERE run_id IN (SELECT run_id FROM train_log))
SELECT run_id, fold, if(count(seq) > 0, 'stopped', 'not_started') AS state,
    arg_max(ckpt_path, seq) FILTER (ckpt_path IS NOT NULL) AS resume_ckpt,
    coalesce(arg_max(global_step, seq) FILTER (ckpt_path IS NOT NULL), 0) AS resume_step,
    coalesce(max(global_step), 0) - resume_step AS steps_lost
FROM planned LEFT JOIN train_log USING (run_id, fold)
GROUP BY run_id, fold HAVING count(train_runtime) = 0"""

HYPERPARAMETER_COMPARISON = f"""
WITH runs AS (
    SELECT run_id, learning_rate, train_batch_size, n_folds, avg(best_score) AS score
    FROM {_RUNNABLE} JOIN ({BEST_CHECKPOINT}) USING (run_id)
    WHERE fold BETWEEN 1 AND n_folds AND isfinite(best_score)
    GROUP BY ALL HAVING count(*) = n_folds)
SELECT learning_rate, train_batch_size, count(*) AS n_runs, avg(score) AS mean_score,
    min(score) AS min_score, max(score) AS max_score,
    first(run_id ORDER BY round(score, 9) DESC, run_id) AS best_run_id
FROM runs GROUP BY ALL"""
