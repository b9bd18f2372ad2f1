"""Feature jobs against their reference SQL."""

import os

import pytest

from cohortspark.plans import clustering as jobs
from cohortspark.plans import clustering_sql as sql
from tests.oracle import assert_same_rows, duckdb_over

CASES = [
    ("diagnosis_counts", jobs.diagnosis_counts, sql.DIAGNOSIS_COUNTS_SQL),
    ("medication_counts", jobs.medication_counts, sql.MEDICATION_COUNTS_SQL),
    ("lab_means", jobs.lab_means, sql.LAB_MEANS_SQL),
    ("feature_union", jobs.feature_union, sql.FEATURE_UNION_SQL),
    ("filtered_features", jobs.filtered_features, sql.FILTERED_FEATURES_SQL),
    ("feature_vocabulary", jobs.feature_vocabulary, sql.FEATURE_VOCABULARY_SQL),
    ("cohort_feature_profile", jobs.cohort_feature_profile, sql.COHORT_FEATURE_PROFILE_SQL),
    ("feature_vectors", jobs.feature_vectors, sql.FEATURE_VECTORS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,query", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, name, job, query):
    data_dir = os.path.join(data_root, folder)
    assert_same_rows(job(spark, data_dir), duckdb_over(data_dir), query)
