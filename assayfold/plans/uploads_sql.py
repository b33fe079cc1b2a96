"""DuckDB SQL equivalents of the upload queries."""

from assayfold.plans.scoring_sql import ensemble_means
from assayfold.plans.terms_sql import missing, number, to_pic50, with_structure

_RECORDS = r"""(
SELECT file_id, generate_subscripts(lines, 1) - 2 AS row_no,
    list_transform(
        regexp_extract_all(unnest(lines) || ',', '("([^"]|"")*"|[^,]*),', 1),
        lambda cell: if(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell)) AS cells
FROM (
    SELECT file_id, regexp_extract_all(
        regexp_replace(csv_text, '^\x{FEFF}', ''), '("[^"]*"|[^\r\n])+') AS lines
    FROM csv_files))"""

_FILES = f"""(
SELECT file_id, kind, coalesce(cells, []) AS header,
    CASE WHEN 'pIC50' IN header THEN 'pIC50' WHEN 'ic50_nM' IN header THEN 'ic50_nM'
        END AS activity_column,
    CASE WHEN cells IS NULL THEN 'empty'
        WHEN 'Smiles' NOT IN header THEN 'no_smiles'
        WHEN kind = 'train' AND activity_column IS NULL THEN 'no_activity'
        ELSE 'ok' END AS status
FROM csv_files LEFT JOIN (SELECT * FROM {_RECORDS} WHERE row_no = -1) USING (file_id))"""

_DATA_ROWS = f"""(
SELECT *, cells[list_position(header, 'Smiles')] AS smiles_cell,
    if({missing("smiles_cell")}, NULL, smiles_cell) AS smiles,
    cells[list_position(header, activity_column)] AS activity_cell,
    cells[list_position(header, 'ID')] AS id_cell
FROM {_FILES} JOIN {_RECORDS} USING (file_id) WHERE status = 'ok' AND row_no >= 0)"""

CSV_HEADER_CHECK = f"""
SELECT file_id, status, activity_column, 'ID' IN header AS has_id, len(header)::INT AS n_columns,
    count(*) FILTER (row_no >= 0) AS n_records
FROM {_FILES} LEFT JOIN {_RECORDS} USING (file_id) GROUP BY ALL"""

CSV_READ_TRAINING = f"""
SELECT file_id, row_no, smiles, activity_column,
    if(activity_column = 'pIC50', x, {to_pic50("x")}) AS pic50
FROM (SELECT *, {number("activity_cell")} AS x FROM {_DATA_ROWS}) WHERE kind = 'train'"""

CSV_READ_TEST = f"""
SELECT file_id, row_no,
    CASE WHEN 'ID' NOT IN header THEN row_no::VARCHAR
        WHEN NOT {missing("id_cell")} THEN id_cell END AS ext_id,
    'ID' NOT IN header AS id_generated, smiles
FROM {_DATA_ROWS} WHERE kind = 'test'"""

SCORE_CSV_FILES = f"""
WITH uploaded AS {with_structure(f"({CSV_READ_TEST})")}
SELECT file_id, row_no, ext_id, pow(10, 9 - pic50) AS ic50_nm
FROM uploaded LEFT JOIN {ensemble_means("uploaded")} USING (structure)"""
