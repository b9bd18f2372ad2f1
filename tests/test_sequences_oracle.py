"""Visit-sequence jobs against their reference SQL."""

import os

import pytest

from cohortspark.plans import sequences as jobs
from cohortspark.plans import sequences_sql as sql
from tests.oracle import assert_same_rows, duckdb_over

CASES = [
    ("load_admission_tables", jobs.load_admission_tables, sql.LOAD_ADMISSION_TABLES_SQL),
    ("code_map", jobs.code_map, sql.CODE_MAP_SQL),
    ("visit_codes", jobs.visit_codes, sql.VISIT_CODES_SQL),
    ("patient_sequences", jobs.patient_sequences, sql.PATIENT_SEQUENCES_SQL),
    ("split_datasets", jobs.split_datasets, sql.SPLIT_DATASETS_SQL),
    ("visit_matrices", jobs.visit_matrices, sql.VISIT_MATRICES_SQL),
    ("padded_sequences", jobs.padded_sequences, sql.PADDED_SEQUENCES_SQL),
    ("visit_batch_export_job", jobs.visit_batch_export_job, sql.VISIT_BATCHES_SQL),
    ("dataset_store", jobs.dataset_store, sql.DATASET_STORE_SQL),
    ("mortality_dataset_job", jobs.mortality_dataset_job, sql.SPLIT_DATASETS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,query", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, name, job, query):
    data_dir = os.path.join(data_root, folder)
    assert_same_rows(job(spark, data_dir), duckdb_over(data_dir), query)
