"""Reference SQL (DuckDB dialect) stating what the claims jobs return.

Each constant runs over views named after the raw tables and is compared with the
Spark job of the same name in the tests.
"""

from cohortspark.functions import concepts as C


def _in_list(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


def _event_time(x: str) -> str:
    """SQL expression: ISO text with offset -> TIMESTAMP (UTC), NULL when malformed."""
    return f"""(CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(Z|[+-][0-9]{{2}}(:?[0-9]{{2}})?)')
 THEN try_strptime(substr({x}, 1, 19), '%Y-%m-%dT%H:%M:%S')
   - to_minutes(CASE WHEN length({x}) = 20 THEN 0
       ELSE (CASE WHEN substr({x}, 20, 1) = '-' THEN -1 ELSE 1 END)
          * (TRY_CAST(substr({x}, 21, 2) AS BIGINT) * 60
             + CASE length({x}) WHEN 22 THEN 0 WHEN 24 THEN TRY_CAST(substr({x}, 23, 2) AS BIGINT)
                    ELSE TRY_CAST(substr({x}, 24, 2) AS BIGINT) END) END)
 END)"""


def _us_number(x: str) -> str:
    return (
        f"TRY_CAST(replace(regexp_extract({x}, '^-?([0-9][0-9,]*(\\.[0-9]*)?|\\.[0-9]+)(E-?[0-9]+)?', 0), ',', '') AS DOUBLE)"
    )


LOADED_EVENTS_SQL = f"""
enc AS (
  SELECT DISTINCT Encounter_ID, Member_ID, Encounter_DateTime FROM encounters
), enc_t AS (
  SELECT Encounter_ID, Member_ID AS patient_id, {_event_time('Encounter_DateTime')} AS ts FROM enc
), diagnoses AS (
  SELECT e.patient_id, d.Encounter_ID AS encounter_id, e.ts, d.code
  FROM encounter_dx d JOIN enc_t e ON d.Encounter_ID = e.Encounter_ID
  WHERE d.code IS NOT NULL AND e.patient_id IS NOT NULL AND e.ts IS NOT NULL
), labs AS (
  SELECT * FROM (
    SELECT Member_ID AS patient_id, {_event_time('Date_Resulted')} AS ts,
           lower(Result_Name) AS test_name, {_us_number('Numeric_Result')} AS value
    FROM lab_results) t
  WHERE ts IS NOT NULL AND value IS NOT NULL AND NOT isnan(value)
), medications AS (
  SELECT * FROM (
    SELECT Member_ID AS patient_id, {_event_time('Order_Date')} AS ts, lower(Drug_Name) AS medicine
    FROM medication_orders) t
  WHERE medicine IS NOT NULL AND ts IS NOT NULL
)"""

ABNORMAL_LAB_CONDITION = f"""(
  (test_name IN ({_in_list(C.HBA1C_TESTS)}) AND value >= {C.HBA1C_MIN})
  OR (test_name IN ({_in_list(C.FASTING_GLUCOSE_TESTS)}) AND value >= {C.FASTING_GLUCOSE_MIN})
  OR (test_name IN ({_in_list(C.RANDOM_GLUCOSE_TESTS)}) AND value > {C.RANDOM_GLUCOSE_ABOVE}))"""

FLAGS_SQL = f"""{LOADED_EVENTS_SQL},
universe AS (
  SELECT patient_id FROM diagnoses UNION SELECT patient_id FROM labs UNION SELECT patient_id FROM medications
), dxf AS (
  SELECT patient_id,
         bool_or(code IN ({_in_list(C.TYPE1_CODES)})) AS t1c,
         bool_or(code IN ({_in_list(C.TYPE2_CODES)})) AS t2c,
         bool_or(starts_with(code, '{C.DIABETES_CODE_PREFIX}') OR code IN ({_in_list(C.DIABETES_RELATED_CODES)})) AS rel
  FROM diagnoses GROUP BY patient_id
), medf AS (
  SELECT patient_id,
         min(CASE WHEN medicine IN ({_in_list(C.TYPE1_DRUGS)}) THEN ts END) AS first_type1,
         min(CASE WHEN medicine IN ({_in_list(C.TYPE2_DRUGS)}) THEN ts END) AS first_type2
  FROM medications GROUP BY patient_id
), labf AS (
  SELECT patient_id, bool_or(contains(test_name, '{C.GLUCOSE_TEST_MARK}')) AS glu,
         bool_or({ABNORMAL_LAB_CONDITION}) AS abn
  FROM labs GROUP BY patient_id
), flags AS (
  SELECT u.patient_id,
         coalesce(t1c, false) AS has_type1_code, coalesce(t2c, false) AS has_type2_code,
         first_type1, first_type2,
         coalesce(rel, false) AS has_related_code, coalesce(glu, false) AS has_glucose_test,
         coalesce(abn, false) AS has_abnormal_lab
  FROM universe u LEFT JOIN dxf USING (patient_id) LEFT JOIN medf USING (patient_id)
       LEFT JOIN labf USING (patient_id)
), cases AS (
  SELECT patient_id,
         CASE WHEN first_type1 IS NULL THEN 'a'
              WHEN first_type2 IS NULL THEN 'b'
              WHEN first_type2 < first_type1 THEN 'c' END AS path
  FROM flags WHERE has_type2_code AND NOT has_type1_code
), labels AS (
  SELECT f.patient_id,
         CAST(CASE WHEN c.path IS NOT NULL THEN 1
                   WHEN has_glucose_test AND NOT has_abnormal_lab AND NOT has_related_code THEN 2
                   ELSE 3 END AS INTEGER) AS label
  FROM flags f LEFT JOIN cases c ON f.patient_id = c.patient_id
)"""

CLEAN_TIMESTAMPS_SQL = f"""
SELECT text, {_event_time('text')} AS ts FROM (
  SELECT Encounter_DateTime AS text FROM encounters UNION
  SELECT Order_Date FROM medication_orders UNION
  SELECT Date_Resulted FROM lab_results) t
WHERE text IS NOT NULL"""

CLEAN_NUMERIC_RESULTS_SQL = f"""
SELECT text, {_us_number('text')} AS value
FROM (SELECT DISTINCT Numeric_Result AS text FROM lab_results WHERE Numeric_Result IS NOT NULL) t"""

ICD9_ROLLUP_SQL = """
SELECT code, CASE WHEN starts_with(code, 'E') THEN substr(code, 1, 4) ELSE substr(code, 1, 3) END AS category
FROM (SELECT DISTINCT CAST(ICD9_CODE AS VARCHAR) AS code FROM diagnoses_icd WHERE ICD9_CODE IS NOT NULL) t"""

LOAD_DIAGNOSES_SQL = f"WITH {LOADED_EVENTS_SQL} SELECT patient_id, encounter_id, ts, code FROM diagnoses"
LOAD_LABS_SQL = f"WITH {LOADED_EVENTS_SQL} SELECT patient_id, ts, test_name, value FROM labs"
LOAD_MEDICATIONS_SQL = f"WITH {LOADED_EVENTS_SQL} SELECT patient_id, ts, medicine FROM medications"

PATIENT_UNIVERSE_SQL = f"WITH {FLAGS_SQL} SELECT patient_id FROM universe"

CONCEPT_SET_FLAGS_SQL = f"""WITH {FLAGS_SQL}
SELECT patient_id, has_type1_code, has_type2_code, first_type1 IS NOT NULL AS has_type1_drug,
       first_type2 IS NOT NULL AS has_type2_drug, has_related_code, has_glucose_test, has_abnormal_lab
FROM flags"""

FIRST_EXPOSURE_ORDER_SQL = f"""WITH {FLAGS_SQL}
SELECT patient_id, first_type1, first_type2, first_type2 < first_type1 AS type2_first
FROM medf WHERE first_type1 IS NOT NULL AND first_type2 IS NOT NULL"""

CASE_COHORT_SQL = f"WITH {FLAGS_SQL} SELECT patient_id, path FROM cases WHERE path IS NOT NULL"

ABNORMAL_LAB_PATIENTS_SQL = f"WITH {LOADED_EVENTS_SQL} SELECT DISTINCT patient_id FROM labs WHERE {ABNORMAL_LAB_CONDITION}"

CONTROL_COHORT_SQL = f"""WITH {FLAGS_SQL}
SELECT patient_id FROM flags WHERE has_glucose_test AND NOT has_abnormal_lab AND NOT has_related_code"""

PHENOTYPE_LABELS_SQL = f"WITH {FLAGS_SQL} SELECT patient_id, label FROM labels"

COHORT_LABEL_COUNTS_SQL = f"""WITH {FLAGS_SQL}
SELECT l.label, CAST(count(x.patient_id) AS BIGINT) AS patients
FROM (VALUES (1), (2), (3)) l(label) LEFT JOIN labels x ON x.label = l.label
GROUP BY l.label"""

QUARANTINE_BAD_EVENTS_SQL = f"""
WITH enc AS (
  SELECT DISTINCT Encounter_ID, Member_ID, Encounter_DateTime FROM encounters
), dx AS (
  SELECT CASE WHEN d.code IS NULL THEN 'null_code'
              WHEN e.Encounter_ID IS NULL THEN 'unknown_encounter'
              WHEN e.Member_ID IS NULL THEN 'null_member'
              WHEN {_event_time('e.Encounter_DateTime')} IS NULL THEN 'bad_time' END AS reason
  FROM encounter_dx d LEFT JOIN enc e ON d.Encounter_ID = e.Encounter_ID
), med AS (
  SELECT CASE WHEN Drug_Name IS NULL THEN 'null_drug'
              WHEN {_event_time('Order_Date')} IS NULL THEN 'bad_time' END AS reason
  FROM medication_orders
), lab AS (
  SELECT CASE WHEN Numeric_Result IS NULL THEN 'null_value'
              WHEN {_us_number('Numeric_Result')} IS NULL OR isnan({_us_number('Numeric_Result')}) THEN 'bad_value'
              WHEN {_event_time('Date_Resulted')} IS NULL THEN 'bad_time' END AS reason
  FROM lab_results
)
SELECT source, reason, CAST(count(*) AS BIGINT) AS rows FROM (
  SELECT 'encounter_dx' AS source, reason FROM dx UNION ALL
  SELECT 'medication_orders', reason FROM med UNION ALL
  SELECT 'lab_results', reason FROM lab) t
WHERE reason IS NOT NULL GROUP BY source, reason"""

COHORT_LABELING_JOB_SQL = PHENOTYPE_LABELS_SQL

STREAMING_EVENT_INGEST_SQL = f"""WITH {LOADED_EVENTS_SQL}
SELECT 'dx' AS kind, patient_id, ts, code AS name, CAST(NULL AS DOUBLE) AS value FROM diagnoses
UNION ALL SELECT 'lab', patient_id, ts, test_name, value FROM labs
UNION ALL SELECT 'med', patient_id, ts, medicine, CAST(NULL AS DOUBLE) FROM medications"""

CASE_PATH_COUNTS_SQL = f"""WITH {FLAGS_SQL}
SELECT p.path, CAST(count(c.patient_id) AS BIGINT) AS patients
FROM (VALUES ('a'), ('b'), ('c')) p(path) LEFT JOIN cases c ON c.path = p.path
GROUP BY p.path"""

CLAIMS_EVENT_LOAD_SQL = f"""WITH enc AS (
  SELECT DISTINCT Encounter_ID, Member_ID, Encounter_DateTime FROM encounters WHERE Member_ID IS NOT NULL
)
SELECT 'dx' AS kind, Member_ID AS patient_id, {_event_time('Encounter_DateTime')} AS ts, code AS name, CAST(NULL AS DOUBLE) AS value
FROM encounter_dx JOIN enc USING (Encounter_ID) WHERE code IS NOT NULL
UNION ALL SELECT 'lab', Member_ID, {_event_time('Date_Resulted')}, lower(Result_Name), {_us_number('Numeric_Result')}
FROM lab_results WHERE Numeric_Result NOT IN ('', 'NaN')
UNION ALL SELECT 'med', Member_ID, {_event_time('Order_Date')}, lower(Drug_Name), NULL
FROM medication_orders WHERE Drug_Name IS NOT NULL"""
