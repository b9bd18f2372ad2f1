"""Streaming ingestion: restarts resume exactly once, and codes may arrive before their encounter."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cohortspark.plans import claims
from cohortspark.streaming.ingest import ClaimsIngest, ingest_claims_stream


def write(folder, name, rows, cols):
    table = pa.table({c: [r[i] for r in rows] for i, c in enumerate(cols)}, schema=pa.schema([(c, pa.string()) for c in cols]))
    pq.write_table(table, os.path.join(folder, name))


ENC = ["Encounter_ID", "Member_ID", "Encounter_DateTime"]
DX = ["Encounter_ID", "code"]
MED = ["Member_ID", "Order_Date", "Drug_Name"]
LAB = ["Member_ID", "Date_Resulted", "Result_Name", "Numeric_Result"]


def test_restart_and_late_encounter(spark, tmp_path):
    src = tmp_path / "src"
    src.mkdir()
    out = str(tmp_path / "out")
    # invented ids and values for the test
    write(src, "encounter_dx-0.parquet", [("E1", "250.00"), ("E2", "401.9"), ("E2", "401.9"), ("E9", "V77.1"), ("E1", None)], DX)
    write(src, "encounters-0.parquet", [("E1", "M1", "2012-03-04T05:06:07Z")], ENC)
    write(src, "medication_orders-0.parquet", [("M1", "2012-03-04T05:06:07-05", "Metformin "), ("M2", "bad", "x")], MED)
    write(src, "lab_results-0.parquet", [("M1", "2012-03-04T05:06:07+05:30", "Glucose", "1,234.5"), ("M1", "2012-03-04T05:06:07Z", "HbA1c", "NaN")], LAB)
    first = {tuple(r) for r in ingest_claims_stream(spark, str(src), out, files_per_trigger=1).collect()}
    assert {r[0] for r in first} == {"dx", "lab", "med"}
    assert len([r for r in first if r[0] == "dx"]) == 1  # only E1's code so far

    # the encounter of E2 arrives later (twice, as identical copies), in a new file
    write(src, "encounters-1.parquet", [("E2", "M2", "2013-01-01T00:00:00-0500"), ("E2", "M2", "2013-01-01T00:00:00-0500"),
                                        ("E1", "M1", "2012-03-04T05:06:07Z")], ENC)
    events = ingest_claims_stream(spark, str(src), out, files_per_trigger=1)
    dx = sorted((r["patient_id"], r["name"]) for r in events.where("kind = 'dx'").collect())
    assert dx == [("M1", "250.00"), ("M2", "401.9"), ("M2", "401.9")]
    assert events.count() == 5  # 3 dx, 1 lab, 1 med: nothing written twice

    # rerunning with no new input changes nothing
    again = ingest_claims_stream(spark, str(src), out, files_per_trigger=1)
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, events.collect()), key=repr)
    assert [r["Encounter_ID"] for r in ClaimsIngest(spark, out).unmatched_codes().collect()] == ["E9"]
    rejects = ClaimsIngest(spark, out).quarantine().select("source", "reason").collect()
    assert sorted(tuple(r) for r in rejects) == [("encounter_dx", "null_code"), ("encounter_dx", "unknown_encounter"),
                                                 ("lab_results", "bad_value"), ("medication_orders", "bad_time")]


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_quarantine_equals_that_of_the_batch_job(spark, data_root, tmp_path, name):
    folder = os.path.join(data_root, name)
    ingest_claims_stream(spark, folder, str(tmp_path))
    got = ClaimsIngest(spark, str(tmp_path)).quarantine().groupBy("source", "reason").count().collect()
    want = claims.quarantine_bad_events(spark, folder).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, want)) and len(want) > 3
