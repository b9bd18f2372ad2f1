"""Reference SQL (DuckDB) for the feature jobs; see ``claims_sql`` for the loaded events."""

from cohortspark.functions import concepts as C
from cohortspark.plans.claims_sql import FLAGS_SQL, LOADED_EVENTS_SQL, _in_list

_FEATURE_STEPS = """dx_counts AS (SELECT patient_id, code, CAST(count(*) AS DOUBLE) AS value FROM diagnoses GROUP BY patient_id, code),
med_counts AS (SELECT patient_id, medicine, CAST(count(*) AS DOUBLE) AS value FROM medications GROUP BY patient_id, medicine),
lab_avg AS (SELECT patient_id, test_name, avg(value) AS value FROM labs GROUP BY patient_id, test_name),
feats AS (
  SELECT patient_id, 'dx' AS kind, code AS name, value FROM dx_counts UNION ALL
  SELECT patient_id, 'lab', test_name, value FROM lab_avg UNION ALL
  SELECT patient_id, 'med', medicine, value FROM med_counts
), vocab AS (
  SELECT kind, name, CAST(row_number() OVER (ORDER BY kind, name) - 1 AS INTEGER) AS idx
  FROM (SELECT DISTINCT kind, name FROM feats) v
)"""
FEATURES_SQL = f"{LOADED_EVENTS_SQL}, {_FEATURE_STEPS}"

DIAGNOSIS_COUNTS_SQL = f"WITH {FEATURES_SQL} SELECT patient_id, code, value FROM dx_counts"
MEDICATION_COUNTS_SQL = f"WITH {FEATURES_SQL} SELECT patient_id, medicine, value FROM med_counts"
LAB_MEANS_SQL = f"WITH {FEATURES_SQL} SELECT patient_id, test_name, value FROM lab_avg"
FEATURE_UNION_SQL = f"WITH {FEATURES_SQL} SELECT patient_id, kind, name, value FROM feats"
FILTERED_FEATURES_SQL = f"""WITH {FEATURES_SQL}
SELECT patient_id, kind, name, value FROM feats
WHERE (kind = 'dx' AND lower(name) IN ({_in_list([c.lower() for c in C.DEFAULT_CODE_ALLOW])}))
   OR (kind = 'lab' AND name IN ({_in_list(C.DEFAULT_TEST_ALLOW)}))
   OR (kind = 'med' AND name IN ({_in_list(C.DEFAULT_DRUG_ALLOW)}))"""
FEATURE_VOCABULARY_SQL = f"WITH {FEATURES_SQL} SELECT kind, name, idx FROM vocab"
FEATURE_VECTORS_SQL = f"""WITH {FEATURES_SQL}
SELECT patient_id, CAST((SELECT count(*) FROM vocab) AS INTEGER) AS size,
       list(idx ORDER BY idx) AS indices, list(value ORDER BY idx) AS "values"
FROM feats JOIN vocab USING (kind, name) GROUP BY patient_id"""
COHORT_FEATURE_PROFILE_SQL = f"""WITH {FLAGS_SQL}, {_FEATURE_STEPS}, totals AS (
  SELECT c.label, count(l.patient_id) AS total FROM (VALUES (1), (2), (3)) c(label) LEFT JOIN labels l ON l.label = c.label GROUP BY c.label
), found AS (
  SELECT label, kind, name, count(*) AS patients, avg(value) AS mean_value FROM feats JOIN labels USING (patient_id) GROUP BY ALL
)
SELECT t.label, v.kind, v.name, coalesce(f.patients, 0) AS patients,
       CASE WHEN total > 0 THEN coalesce(f.patients, 0) / total END AS share, f.mean_value
FROM vocab v CROSS JOIN totals t LEFT JOIN found f ON f.label = t.label AND f.kind = v.kind AND f.name = v.name"""
