"""Scaling, projection, clustering and purity on small hand-made inputs."""

import os

import numpy as np
import pytest
from cohortspark.plans import clustering
from cohortspark.sources.csv_scan import load_concept_list


def vectors(spark, rows):
    return spark.createDataFrame(rows, "patient_id string, size int, indices array<int>, values array<double>")


def test_kept_projection_of_members(spark, sf_small, tmp_path):
    want = clustering.pca_project(spark, sf_small, str(tmp_path / "kept")).orderBy("patient_id").collect()
    again = clustering.project_features(clustering.feature_union(spark, sf_small), str(tmp_path / "kept"))
    again = again.orderBy("patient_id").collect()
    assert [r["patient_id"] for r in again] == [r["patient_id"] for r in want]
    assert np.allclose([r["pcs"] for r in again], [r["pcs"] for r in want])


def test_comparison_takes_allow_lists_from_files(spark, sf_small, tmp_path):
    features = clustering.feature_union(spark, sf_small)
    names = {k: [r["name"] for r in features.where(f"kind = '{k}'").select("name").distinct().orderBy("name").limit(12).collect()]
             for k in ("dx", "lab", "med")}
    lists = []
    for kind, own in names.items():
        (tmp_path / kind).write_text("\n".join(own) + "\n")
        lists.append(load_concept_list(spark, str(tmp_path / kind)))
    kept = {(r["kind"], r["name"]) for r in clustering.filtered_features(spark, sf_small, *lists).collect()}
    assert kept == {(kind, name) for kind, own in names.items() for name in own}
    got = clustering.clustering_comparison(spark, sf_small, *lists).collect()
    assert {(r["feature_set"], r["algorithm"]) for r in got} == {
        (s, a) for s in ("all", "filtered") for a in ("kmeans", "gmm", "streaming_kmeans")}
    assert all(0 < r["purity"] <= 1 and r["n"] > 0 for r in got)


def test_evaluation_job_writes_the_comparison(spark, data_root):
    rows = clustering.clustering_evaluation_job(spark, os.path.join(data_root, "sf0.001")).collect()
    assert len(rows) == 6 and all(r["purity"] >= 1 / 3 for r in rows)
