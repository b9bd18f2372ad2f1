"""Claims jobs against their reference SQL, on the small and the odd tables."""

import os

import pytest

from cohortspark.plans import claims, claims_sql
from tests.oracle import assert_same_rows, duckdb_over

CASES = [
    ("clean_timestamps", claims.clean_timestamps, claims_sql.CLEAN_TIMESTAMPS_SQL),
    ("clean_numeric_results", claims.clean_numeric_results, claims_sql.CLEAN_NUMERIC_RESULTS_SQL),
    ("icd9_rollup", claims.icd9_rollup, claims_sql.ICD9_ROLLUP_SQL),
    ("load_diagnoses", claims.load_diagnoses, claims_sql.LOAD_DIAGNOSES_SQL),
    ("load_labs", claims.load_labs, claims_sql.LOAD_LABS_SQL),
    ("load_medications", claims.load_medications, claims_sql.LOAD_MEDICATIONS_SQL),
    ("patient_universe", claims.patient_universe, claims_sql.PATIENT_UNIVERSE_SQL),
    ("concept_set_flags", claims.concept_set_flags, claims_sql.CONCEPT_SET_FLAGS_SQL),
    ("first_exposure_order", claims.first_exposure_order, claims_sql.FIRST_EXPOSURE_ORDER_SQL),
    ("case_cohort", claims.case_cohort, claims_sql.CASE_COHORT_SQL),
    ("abnormal_lab_patients", claims.abnormal_lab_patients, claims_sql.ABNORMAL_LAB_PATIENTS_SQL),
    ("control_cohort", claims.control_cohort, claims_sql.CONTROL_COHORT_SQL),
    ("phenotype_labels", claims.phenotype_labels, claims_sql.PHENOTYPE_LABELS_SQL),
    ("cohort_label_counts", claims.cohort_label_counts, claims_sql.COHORT_LABEL_COUNTS_SQL),
    ("quarantine_bad_events", claims.quarantine_bad_events, claims_sql.QUARANTINE_BAD_EVENTS_SQL),
    ("claims_event_load_job", claims.claims_event_load_job, claims_sql.CLAIMS_EVENT_LOAD_SQL),
    ("case_path_counts", claims.case_path_counts, claims_sql.CASE_PATH_COUNTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, name, job, sql):
    data_dir = os.path.join(data_root, folder)
    assert_same_rows(job(spark, data_dir), duckdb_over(data_dir), sql)


def test_labeling_job_and_stream_match_sql(spark, data_root):
    from cohortspark.plans import streams

    data_dir = os.path.join(data_root, "odd")
    con = duckdb_over(data_dir)
    assert_same_rows(claims.cohort_labeling_job(spark, data_dir), con, claims_sql.COHORT_LABELING_JOB_SQL)
    assert_same_rows(streams.streaming_event_ingest(spark, data_dir), con, claims_sql.STREAMING_EVENT_INGEST_SQL)
