"""Physical plans: native expressions only, no cross joins, filters and pruning at the scan."""

import os

import pytest

from cohortspark.functions.parsing import event_time
from cohortspark.operators.features import features_from_events
from cohortspark.plans import claims, graph, sequences
from cohortspark.sources.claims import load_diagnoses, load_labs, load_medications

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "MapInArrow")
CROSS_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [claims.clean_timestamps, claims.load_diagnoses, claims.phenotype_labels,
                                 claims.quarantine_bad_events, graph.graph_edges, graph.transition_weights,
                                 graph.jaccard_top_k, sequences.split_datasets, sequences.visit_matrices],
                         ids=lambda f: f.__name__)
def test_native_and_no_cross_join(spark, data_root, job):
    plan = plan_of(job(spark, os.path.join(data_root, "sf0.001")))
    assert not any(n in plan for n in PYTHON_NODES), plan
    assert not any(n in plan for n in CROSS_NODES), plan


def test_filters_and_pruning_reach_the_scan(spark, data_root):
    plan = plan_of(claims.load_diagnoses(spark, os.path.join(data_root, "sf0.001")))
    assert "PushedFilters: [IsNotNull(code)" in plan or "IsNotNull(code)" in plan
    assert "ReadSchema: struct<Encounter_ID:string,code:string>" in plan
    labs = plan_of(claims.load_labs(spark, os.path.join(data_root, "sf0.001")).select("patient_id"))
    assert "ReadSchema: struct<Member_ID:string,Date_Resulted:string,Numeric_Result:string>" in labs


def test_cases_need_no_labs(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    assert "lab_results" not in plan_of(claims.case_cohort(spark, folder))
    assert "lab_results" not in plan_of(claims.case_path_counts(spark, folder))


@pytest.fixture
def events(spark):
    """Diagnoses, labs and drug orders of three members, made up for the test."""
    time = "2012-03-04T05:06:07Z"
    encounters = spark.createDataFrame([(f"E{i}", f"M{i}", time) for i in range(3)], "Encounter_ID string, Member_ID string, Encounter_DateTime string")
    codes = spark.createDataFrame([("E0", "250.00"), ("E0", "250.00"), ("E1", "401.9"), ("E2", None)], "Encounter_ID string, code string")
    labs = spark.createDataFrame([("M1", time, "Glucose", "80"), ("M2", time, "Glucose", "400")],
                                 "Member_ID string, Date_Resulted string, Result_Name string, Numeric_Result string")
    drugs = spark.createDataFrame([("M2", time, "Warfarin")], "Member_ID string, Order_Date string, Drug_Name string")
    return lambda: (load_diagnoses(encounters, codes), load_labs(labs), load_medications(drugs))


def test_codes_are_not_sorted_to_meet_their_encounters(spark, events):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables of full size
    try:
        plan = plan_of(events()[0])
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "ShuffledHashJoin" in plan and "Sort" not in plan


def test_event_times_are_read_without_rewriting_their_text(spark):
    times = spark.createDataFrame([("2012-03-04T05:06:07+0530",), ("2012-03-04T05:06:07Z\n",), ("2012-03-04T05:06:07+19:00",)], "t string")
    read = times.select(event_time("t").cast("long").alias("s"))
    assert "regexp_replace" not in plan_of(read)
    assert [r["s"] for r in read.collect()] == [1330817767, None, None]
