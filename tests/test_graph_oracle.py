"""Graph jobs against their reference SQL."""

import os

import pytest

from cohortspark.plans import graph as jobs
from cohortspark.plans import graph_sql as sql
from cohortspark.plans import streams
from tests.oracle import assert_same_rows, duckdb_over

CASES = [
    ("load_patients", jobs.load_patients, sql.LOAD_PATIENTS_SQL),
    ("load_graph_events", jobs.load_graph_events, sql.LOAD_GRAPH_EVENTS_SQL),
    ("latest_events", jobs.latest_events, sql.LATEST_EVENTS_SQL),
    ("streaming_graph_update", streams.streaming_graph_update, sql.PATIENT_LINKS_SQL),
    ("graph_vertices", jobs.graph_vertices, sql.GRAPH_VERTICES_SQL),
    ("graph_edges", jobs.graph_edges, sql.GRAPH_EDGES_SQL),
    ("transition_weights", jobs.transition_weights, sql.TRANSITION_WEIGHTS_SQL),
    ("patient_neighbor_sets", jobs.patient_neighbor_sets, sql.PATIENT_NEIGHBOR_SETS_SQL),
    ("patient_graph_job", jobs.patient_graph_job, sql.PATIENT_GRAPH_JOB_SQL),
    ("jaccard_top_k", jobs.jaccard_top_k, sql.JACCARD_TOP_K_SQL),
    ("jaccard_all_pairs", jobs.jaccard_all_pairs, sql.JACCARD_ALL_PAIRS_SQL),
    ("jaccard_similar_pairs", jobs.jaccard_similar_pairs, sql.JACCARD_SIMILAR_PAIRS_SQL),
    ("jaccard_top_k_all_patients", jobs.jaccard_top_k_all_patients, sql.JACCARD_TOP_K_ALL_PATIENTS_SQL),
]

WALK_CASES = [
    ("random_walk_scores", jobs.random_walk_scores, sql.RANDOM_WALK_SCORES_SQL),
    ("random_walk_top_k", jobs.random_walk_top_k, sql.RANDOM_WALK_TOP_K_SQL),
    ("graph_similarity_job", jobs.graph_similarity_job, sql.GRAPH_SIMILARITY_JOB_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,query", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, name, job, query):
    data_dir = os.path.join(data_root, folder)
    assert_same_rows(job(spark, data_dir), duckdb_over(data_dir), query)


@pytest.mark.parametrize("name,job,query", WALK_CASES, ids=[c[0] for c in WALK_CASES])
def test_walk_matches_reference_sql(spark, data_root, name, job, query):
    data_dir = os.path.join(data_root, "sf0.001")
    assert_same_rows(job(spark, data_dir), duckdb_over(data_dir), query)
