"""Small worked cases of jobs that take parameters or run again on new input."""

import inspect
import os

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cohortspark.operators import sequences
from cohortspark.operators.features import cohort_feature_profile
from cohortspark.plans import claims, clustering, graph, streams
from cohortspark.plans import sequences as sequence_jobs
from cohortspark.plans.claims_sql import STREAMING_EVENT_INGEST_SQL
from cohortspark.sources.claims import UnreadableEvents
from tests.oracle import assert_same_rows, duckdb_over


def write(folder, name, **columns):
    os.makedirs(folder, exist_ok=True)
    pq.write_table(pa.table({c: pa.array(v, type=pa.string() if all(x is None or isinstance(x, str) for x in v) else None)
                             for c, v in columns.items()}), os.path.join(folder, f"{name}.parquet"))


def claims_folder(folder, order_time):
    """Invented claims of one member."""
    write(folder, "encounters", Encounter_ID=["E1"], Member_ID=["M1"], Encounter_DateTime=["2011/03/04 10:00"])
    write(folder, "encounter_dx", Encounter_ID=["E1"], code=["401.9"])
    write(folder, "lab_results", Member_ID=["M1"], Date_Resulted=["2011/03/05 10:00"], Result_Name=["HbA1c"], Numeric_Result=["7.5%"])
    write(folder, "medication_orders", Member_ID=["M1"], Order_Date=[order_time], Drug_Name=["Metformin "])
    return str(folder)


def test_event_load_drops_unreadable_rows(spark, data_root):
    folder = os.path.join(data_root, "odd")
    assert_same_rows(claims.claims_event_load_job(spark, folder, on_error="drop"), duckdb_over(folder), STREAMING_EVENT_INGEST_SQL)


def test_event_load_fails_before_it_writes(spark, tmp_path):
    folder = claims_folder(tmp_path / "in", "soon")
    with pytest.raises(UnreadableEvents):
        claims.claims_event_load_job(spark, folder, "yyyy/MM/dd HH:mm", "fail", str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()
    with pytest.raises(ValueError):
        claims.claims_event_load_job(spark, folder, on_error="ignore")


def test_event_load_with_a_time_pattern(spark, tmp_path):
    folder = claims_folder(tmp_path / "in", "2011/03/06 11:30")
    rows = claims.claims_event_load_job(spark, folder, "yyyy/MM/dd HH:mm", "fail").selectExpr("kind", "name", "unix_seconds(ts) s", "value")
    day = 1299196800  # 2011-03-04 in UTC
    assert sorted(map(tuple, rows.collect())) == [
        ("dx", "401.9", day + 36000, None), ("lab", "hba1c", day + 86400 + 36000, 7.5), ("med", "metformin ", day + 2 * 86400 + 41400, None)]
    assert claims.claims_event_load_job(spark, folder).where("ts IS NOT NULL").isEmpty()  # not in ISO-8601
    zoned = claims_folder(tmp_path / "zoned", "2011/03/06 11:30 +0100")
    drug = claims.claims_event_load_job(spark, zoned, "yyyy/MM/dd HH:mm Z", "drop").selectExpr("kind", "unix_seconds(ts) s").collect()
    assert [tuple(r) for r in drug] == [("med", day + 2 * 86400 + 37800)]


def test_links_do_not_depend_on_order_batches_or_restarts(spark, tmp_path):
    src, out = tmp_path / "src", str(tmp_path / "out")
    write(src, "lab-0", subject_id=[1, 1], date=[20, 10], lab_name=["Na", "Na"], value=["5", "9"])
    write(src, "lab_results", subject_id=[7], date=[1], lab_name=["another table"], value=["1"])
    write(src, "diagnostic-0", subject_id=[2, 2], date=[5, 5], code=["4019", "4019"], sequence=pa.array([1, 3], pa.int32()))
    write(src, "medication-0", subject_id=[1], date=[7], med_name=["x"])
    streams.streaming_graph_update(spark, str(src), out)
    write(src, "lab-1", subject_id=[1, 1], date=[20, 3], lab_name=["Na", "Na"], value=["6", "8"])
    streams.streaming_graph_update(spark, str(src), out)
    links = streams.streaming_graph_update(spark, str(src), out)  # nothing new
    assert sorted(map(tuple, links.collect())) == [
        ("diagnostic", 2, "4019", 2, 5, None, 3), ("lab", 1, "Na", 4, 20, "6", None), ("medication", 1, "x", 1, 7, None, None)]


def test_new_members_are_projected_by_the_fit_of_known_ones(spark, sf_small, tmp_path):
    got = {r["patient_id"]: r["pcs"] for r in clustering.new_member_projection_job(spark, sf_small, model_dir=str(tmp_path / "m")).collect()}
    con = duckdb_over(sf_small)
    first = dict(con.execute(f"SELECT patient_id, min(ts) < '2010-01-01' FROM ({STREAMING_EVENT_INGEST_SQL}) e GROUP BY 1").fetchall())
    features = [tuple(r) for r in clustering.feature_union(spark, sf_small).collect()]
    assert set(got) == {p for p, known in first.items() if not known} and len(got) > 3
    names = {f: i for i, f in enumerate(sorted({(k, n) for p, k, n, _ in features if first[p]}))}
    members = {p: i for i, p in enumerate(sorted(first))}
    x = np.zeros((len(members), len(names)))
    for p, k, n, v in features:
        if (k, n) in names:
            x[members[p], names[k, n]] = v
    known = np.array([first[p] for p in members])
    spread = x[known].std(axis=0, ddof=1)
    z = np.divide(x - x[known].mean(axis=0), spread, out=np.zeros_like(x), where=np.ptp(x[known], axis=0) > 0)
    _, s, v = np.linalg.svd(z[known], full_matrices=False)
    clear = [k for k in range(10) if min(abs(s[k] - s[j]) for j in range(len(s)) if j != k) > 1e-3 * s[0]]
    assert clear
    for k in clear:
        w = v[k] * np.sign(v[k][np.argmax(np.abs(v[k]))])
        for p, pcs in got.items():
            assert pcs[k] == pytest.approx(z[members[p]] @ w, abs=1e-5)


def test_projection_without_known_members_has_no_components(spark, sf_small):
    rows = clustering.new_member_projection_job(spark, sf_small, cutoff="1990-01-01T00:00:00Z").collect()
    assert rows and all(r["pcs"] == [] for r in rows)


def test_profile_counts_each_member_once(spark):
    features = spark.createDataFrame([("a", "lab", "glucose", 100.0), ("b", "lab", "glucose", 140.0)],
                                     "patient_id string, kind string, name string, value double")
    labels = spark.createDataFrame([(p, 1) for p in "abcd"], "patient_id string, label int")
    totals = spark.createDataFrame([(1, 4), (2, 0)], "label int, patients bigint")
    got = cohort_feature_profile(features, labels, totals).collect()
    assert sorted(map(tuple, got)) == [(1, "lab", "glucose", 2, 0.5, 120.0), (2, "lab", "glucose", 0, None, None)]


@pytest.mark.parametrize("binary,cells", [(True, [[1], [1, 1], []]), (False, [[1], [2, 1], []])])
def test_visit_batches_are_padded(spark, binary, cells):
    seqs = spark.createDataFrame([(1, [[0], [1, 1, 2]], None, "train"), (2, [[0], [0], [3]], 1, "train")],
                                 "SUBJECT_ID bigint, visits array<array<int>>, label int, split string")
    row = sequences.visit_batches(seqs, 4, binary).where("SUBJECT_ID = 1").first()
    assert (row["batch"], row["position"], row["length"], row["width"]) == (0, 1, 2, 4)
    assert row["codes"] == [[0], [1, 2], []] and row["values"] == cells


@pytest.mark.parametrize("job, table", [
    (claims.cohort_labeling_job, "lab_results"), (graph.patient_graph_job, "lab"), (sequence_jobs.mortality_dataset_job, "admissions"),
    (sequence_jobs.dataset_store, "admissions"), (sequence_jobs.visit_batch_export_job, "admissions"), (claims.claims_event_load_job, "lab_results"),
], ids=lambda x: getattr(x, "__name__", x))
def test_a_second_run_replaces_the_first(spark, sf_small, tmp_path, job, table):
    """Runs on all rows, then on fewer, into one folder: only the rows of the last run are left."""
    fewer = tmp_path / "in"
    fewer.mkdir()
    for file in set(os.listdir(sf_small)) - {f"{table}.parquet"}:
        os.symlink(os.path.join(sf_small, file), fewer / file)
    rows = pq.read_table(os.path.join(sf_small, f"{table}.parquet"))
    pq.write_table(rows.slice(0, rows.num_rows // 3), fewer / f"{table}.parquet")
    out = {"out_dir" if "out_dir" in inspect.signature(job).parameters else "folder": str(tmp_path / "out")}
    text = lambda df: sorted(map(str, df.collect()))
    first, second = text(job(spark, sf_small, **out)), text(job(spark, str(fewer), **out))
    assert second == text(job(spark, str(fewer))) != first
