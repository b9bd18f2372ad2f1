"""Allow-list files, allow-list filtering, and streaming k-means fed by a real stream."""

import csv
import io
import os
import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cohortspark.operators.features import filtered_features
from cohortspark.sources.csv_scan import csv_table_scan, load_concept_list, view_name_for


def test_view_names():
    assert view_name_for("/data/encounters.csv") == "encounters"
    assert view_name_for("/data/encounters.csv/") == "encounters"
    assert view_name_for("s3://b/x/lab_results") == "lab_results"


def test_concept_list_and_filtering(spark, tmp_path):
    # invented allow-list entries for the test
    (tmp_path / "icd9.txt").write_text("V77.1\n250.00\n\n250.00\n")
    (tmp_path / "labs.txt").write_text("Glucose\n")
    (tmp_path / "meds.txt").write_text("Metformin\nglucatrol \n")
    codes = load_concept_list(spark, str(tmp_path / "icd9.txt"))
    assert sorted(r["name"] for r in codes.collect()) == ["", "250.00", "v77.1"]
    feats = spark.createDataFrame(
        [("p1", "dx", "V77.1", 1.0), ("p1", "dx", "v77.1", 2.0), ("p1", "lab", "glucose", 90.0),
         ("p2", "med", "glucatrol ", 1.0), ("p2", "med", "glucatrol", 1.0), ("p3", "lab", "hba1c", 6.0)],
        "patient_id string, kind string, name string, value double")
    got = filtered_features(feats, codes, load_concept_list(spark, str(tmp_path / "labs.txt")),
                            load_concept_list(spark, str(tmp_path / "meds.txt")))
    want = {("p1", "dx", "V77.1"), ("p1", "dx", "v77.1"), ("p1", "lab", "glucose"), ("p2", "med", "glucatrol ")}
    assert {(r["patient_id"], r["kind"], r["name"]) for r in got.collect()} == want
    same = filtered_features(feats, ["250.00", "v77.1"], ["glucose"], ["metformin", "glucatrol "])
    assert {(r["patient_id"], r["kind"], r["name"]) for r in same.collect()} == want


def test_stored_encounters_join_without_a_shuffle(spark, data_root, tmp_path):
    from cohortspark.sources.bucketed import load_stored_diagnoses, store_encounters
    from cohortspark.sources.claims import load_diagnoses

    tables = [spark.read.parquet(os.path.join(data_root, "odd", f"{t}.parquet")) for t in ("encounters", "encounter_dx")]
    store_encounters(*tables, "bucketed_claims", 4, str(tmp_path / "store"))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables of full size
    try:
        stored = load_stored_diagnoses(spark, "bucketed_claims")
        assert "Exchange" not in stored._jdf.queryExecution().executedPlan().toString()
        assert sorted(map(str, stored.collect())) == sorted(map(str, load_diagnoses(*tables).collect()))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


@pytest.mark.parametrize("part_bytes", [40, 700, 1 << 20])
def test_quoted_line_breaks_are_read_by_several_tasks(spark, tmp_path, part_bytes):
    draw = random.Random(part_bytes)
    word = lambda: "".join(draw.choice('ab ,"\n\n') for _ in range(draw.choice([1, 3, 8, 60]))).strip() or "x"
    rows, folder = [], tmp_path / "notes.csv"
    folder.mkdir()
    for number in range(3):
        own = [[f"{number}-{i}", word(), word()] for i in range(120)]
        text = io.StringIO()
        writer = csv.writer(text, lineterminator="\r\n" if number == 1 else "\n")
        writer.writerows([["id", "two\nlines", "note"], *own])
        writer.writerows([["too", "few"], ["one", "too", "many", "fields"]])  # malformed on purpose
        (folder / f"{number}.csv").write_text(text.getvalue(), newline="")
        rows += own
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(part_bytes))
    try:
        table = csv_table_scan(spark, str(folder), multi_line=True)
        assert table.columns == ["id", "two\nlines", "note"]
        assert sorted(map(list, table.collect())) == sorted(rows)
        assert sorted(r.id for r in spark.table("notes").select("id").collect()) == sorted(r[0] for r in rows)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
