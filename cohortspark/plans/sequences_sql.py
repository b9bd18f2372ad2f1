"""Reference SQL (DuckDB) for the visit-sequence jobs."""

SEQUENCES_SQL = """
cats AS (
  SELECT DISTINCT CASE WHEN starts_with(CAST(ICD9_CODE AS VARCHAR), 'E') THEN substr(CAST(ICD9_CODE AS VARCHAR), 1, 4)
                       ELSE substr(CAST(ICD9_CODE AS VARCHAR), 1, 3) END AS category
  FROM diagnoses_icd WHERE split = 'train' AND ICD9_CODE IS NOT NULL
), code_map AS (
  SELECT category, CAST(row_number() OVER (ORDER BY category) - 1 AS INTEGER) AS idx FROM cats
), mapped AS (
  SELECT d.HADM_ID, d.SEQ_NUM, m.idx
  FROM diagnoses_icd d JOIN code_map m
    ON m.category = CASE WHEN starts_with(CAST(d.ICD9_CODE AS VARCHAR), 'E') THEN substr(CAST(d.ICD9_CODE AS VARCHAR), 1, 4)
                         ELSE substr(CAST(d.ICD9_CODE AS VARCHAR), 1, 3) END
  WHERE d.ICD9_CODE IS NOT NULL
), stay_codes AS (
  SELECT HADM_ID, list(idx ORDER BY SEQ_NUM, idx) AS codes FROM mapped GROUP BY HADM_ID
), stays AS (
  SELECT DISTINCT SUBJECT_ID, HADM_ID, ADMITTIME, split FROM admissions
), seqs AS (
  SELECT s.SUBJECT_ID,
         list(c.codes ORDER BY strptime(s.ADMITTIME, '%Y-%m-%d %H:%M:%S'), s.HADM_ID) AS visits,
         min(s.split) AS split
  FROM stays s JOIN stay_codes c ON s.HADM_ID = c.HADM_ID GROUP BY s.SUBJECT_ID
), labelled AS (
  SELECT q.SUBJECT_ID, q.visits, CAST(m.MORTALITY AS INTEGER) AS label, q.split
  FROM seqs q LEFT JOIN mortality m ON m.SUBJECT_ID = q.SUBJECT_ID
), train_seqs AS (
  SELECT s.SUBJECT_ID,
         list(c.codes ORDER BY strptime(s.ADMITTIME, '%Y-%m-%d %H:%M:%S'), s.HADM_ID) AS visits,
         min(s.split) AS split
  FROM stays s JOIN stay_codes c ON s.HADM_ID = c.HADM_ID WHERE s.split = 'train' GROUP BY s.SUBJECT_ID
)"""

CODE_MAP_SQL = f"WITH {SEQUENCES_SQL} SELECT category, idx FROM code_map"
VISIT_CODES_SQL = f"WITH {SEQUENCES_SQL} SELECT HADM_ID, codes FROM stay_codes"
SPLIT_DATASETS_SQL = f"WITH {SEQUENCES_SQL} SELECT SUBJECT_ID, visits, label, split FROM labelled"
PATIENT_SEQUENCES_SQL = f"""WITH {SEQUENCES_SQL}
SELECT q.SUBJECT_ID, q.visits, CAST(m.MORTALITY AS INTEGER) AS label, q.split
FROM train_seqs q LEFT JOIN mortality m ON m.SUBJECT_ID = q.SUBJECT_ID"""
DATASET_STORE_SQL = SPLIT_DATASETS_SQL
VISIT_MATRICES_SQL = f"""WITH {SEQUENCES_SQL}, per_visit AS (
  SELECT SUBJECT_ID, split, CAST(v.pos - 1 AS INTEGER) AS visit, v.codes
  FROM labelled, LATERAL (SELECT unnest(visits) AS codes, generate_subscripts(visits, 1) AS pos) v
)
SELECT SUBJECT_ID, split, visit, code, CAST(count(*) AS INTEGER) AS count
FROM (SELECT SUBJECT_ID, split, visit, unnest(codes) AS code FROM per_visit) t
GROUP BY SUBJECT_ID, split, visit, code"""
PADDED_SEQUENCES_SQL = f"""WITH {SEQUENCES_SQL}, b AS (
  SELECT split, CAST((row_number() OVER (PARTITION BY split ORDER BY SUBJECT_ID) - 1) // 32 AS INTEGER) AS batch,
         SUBJECT_ID, CAST(len(visits) AS INTEGER) AS length, label
  FROM labelled
)
SELECT split, batch,
       CAST(row_number() OVER (PARTITION BY split, batch ORDER BY length DESC, SUBJECT_ID) - 1 AS INTEGER) AS position,
       SUBJECT_ID, length, CAST(max(length) OVER (PARTITION BY split, batch) AS INTEGER) AS padded_length, label
FROM b"""
VISIT_BATCHES_SQL = f"""WITH padded AS ({PADDED_SEQUENCES_SQL}), sets AS ({SPLIT_DATASETS_SQL}), map AS ({CODE_MAP_SQL}), cells AS (
  SELECT SUBJECT_ID, list_transform(visits, lambda v: list_sort(list_distinct(v))) AS codes FROM sets
), filled AS (
  SELECT p.*, list_concat(codes, list_transform(range(padded_length - length), lambda i: CAST([] AS INTEGER[]))) AS codes
  FROM padded p JOIN cells USING (SUBJECT_ID)
)
SELECT split, batch, position, SUBJECT_ID, length, CAST((SELECT count(*) FROM map) AS INTEGER) AS width, codes,
       list_transform(codes, lambda v: list_transform(v, lambda c: 1)) AS "values", label
FROM filled"""
LOAD_ADMISSION_TABLES_SQL = """
SELECT d.SUBJECT_ID, d.HADM_ID, d.SEQ_NUM, CAST(d.ICD9_CODE AS VARCHAR) AS ICD9_CODE, a.ADMITTIME, m.MORTALITY
FROM (SELECT * FROM diagnoses_icd WHERE split = 'train') d
LEFT JOIN (SELECT DISTINCT HADM_ID, ADMITTIME FROM admissions) a ON a.HADM_ID = d.HADM_ID
LEFT JOIN (SELECT DISTINCT SUBJECT_ID, MORTALITY FROM mortality) m ON m.SUBJECT_ID = d.SUBJECT_ID"""
