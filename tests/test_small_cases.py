"""Hand-built cases for the boundaries of cohorts, cleaning, graph, similarity and sequences.

All ids, codes, drugs and values here are invented for the tests.
"""

import datetime as dt
import itertools

import numpy as np
import pytest

from cohortspark.functions.parsing import event_time, icd9_category, us_number
from cohortspark.operators import graph as G, sequences as SEQ
from cohortspark.sources import store


def ts(s):
    return dt.datetime.fromisoformat(s)


def test_cleaning_examples(spark):
    texts = ["2012-03-04T05:06:07Z", "2012-03-04T05:06:07-05", "2012-03-04T05:06:07-0500",
             "2012-03-04T05:06:07+05:30", "2012-13-04T05:06:07Z", "2012-02-30T05:06:07Z", "N/A", "2012-03-04T05:06:07"]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select("t", event_time("t").cast("long").alias("s"))
    got = {r["t"]: r["s"] for r in df.collect()}
    base = int(dt.datetime(2012, 3, 4, 5, 6, 7, tzinfo=dt.timezone.utc).timestamp())
    assert got["2012-03-04T05:06:07Z"] == base
    assert got["2012-03-04T05:06:07-05"] == got["2012-03-04T05:06:07-0500"] == base + 5 * 3600
    assert got["2012-03-04T05:06:07+05:30"] == base - 5 * 3600 - 1800
    assert all(got[t] is None for t in texts[4:])
    nums = {"1,234.5": 1234.5, "12abc": 12.0, "7.5%": 7.5, ".5": 0.5, "1E3": 1000.0, "1e3": 1.0,
            ">5": None, "+5": None, " 98": None, "": None, "Pending": None, "NaN": None}
    df = spark.createDataFrame([(k,) for k in nums], "t string").select("t", us_number("t").alias("v"))
    assert {r["t"]: r["v"] for r in df.collect()} == nums
    codes = {"4019": "401", "0389": "038", "V3000": "V30", "E8490": "E849", "E8": "E8", "v3000": "v30"}
    df = spark.createDataFrame([(k,) for k in codes], "c string").select("c", icd9_category("c").alias("k"))
    assert {r["c"]: r["k"] for r in df.collect()} == codes


def small_graph(spark, sets, patients=None):
    """Patients with concept sets {name: kind}; every event on one date."""
    rows = []
    for pid, concepts in sets.items():
        for name, kind in concepts:
            rows.append((kind, pid, name, 1, None, None))
    latest = spark.createDataFrame(rows, "kind string, subject_id bigint, name string, date bigint, value string, sequence int")
    pats = spark.createDataFrame([(p, "F", "1950-01-01 00:00:00", "") for p in (patients or sets)],
                                 "subject_id bigint, sex string, dob string, dod string")
    vertices = G.graph_vertices(pats, latest).cache()
    edges = G.graph_edges(latest, vertices).cache()
    return pats, vertices, edges


def random_sets(spark, n, vocab, seed):
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        size = int(rng.integers(0, 8))
        base = list(rng.choice(vocab, size=size, replace=False)) if size else []
        if i % 7 == 1 and rows:  # near copies of an earlier set
            base = list(rows[-1][1][:-1]) + [int(rng.integers(0, vocab))]
        c = sorted({int(x) for x in base})
        rows.append((i, c, len(c)))
    return rows, spark.createDataFrame(rows, "subject_id bigint, concepts array<bigint>, n int")


def brute(rows):
    out = {}
    for (a, ca, _), (b, cb, _) in itertools.combinations(rows, 2):
        sa, sb = set(ca), set(cb)
        u = len(sa | sb)
        out[(a, b)] = len(sa & sb) / u if u else 0.0
    return out


@pytest.mark.parametrize("hot", [False, True])
def test_transition_weights_with_a_very_common_concept(spark, hot):
    pairs = [(p, 1000 + c) for p in range(60) for c in range(p % 4 + 1)] + [(p, 2000) for p in range(60) if hot]
    edges = spark.createDataFrame(pairs + [(c, p) for p, c in pairs], "src bigint, dst bigint")
    degree = {}
    for p, c in pairs:
        degree[p], degree[c] = degree.get(p, 0) + 1, degree.get(c, 0) + 1
    got = {(r["src"], r["dst"]): r["weight"] for r in G.transition_weights(edges).collect()}
    assert got == {(a, b): 1 / degree[a] for p, c in pairs for a, b in ((p, c), (c, p))}


def test_sequences_worked_example(spark, tmp_path):
    dx = spark.createDataFrame(
        [(1, 10, 1, "4019", "train"), (1, 10, 2, "4011", "train"), (1, 10, 3, "E8490", "train"),
         (1, 11, 1, "0389", "train"), (1, 11, 2, None, "train"), (2, 20, 1, "4019", "test"), (2, 20, 2, "V3000", "test")],
        "SUBJECT_ID bigint, HADM_ID bigint, SEQ_NUM int, ICD9_CODE string, split string")
    adm = spark.createDataFrame([(1, 10, "2010-02-01 00:00:00", "train"), (1, 11, "2010-01-01 00:00:00", "train"),
                                 (2, 20, "2010-01-01 00:00:00", "test")], "SUBJECT_ID bigint, HADM_ID bigint, ADMITTIME string, split string")
    mort = spark.createDataFrame([(1, 0, "train")], "SUBJECT_ID bigint, MORTALITY int, split string")
    codes = SEQ.code_map(dx)
    assert sorted(tuple(r) for r in codes.collect()) == [("038", 0), ("401", 1), ("E849", 2)]
    seqs = SEQ.sequences(adm, SEQ.visit_codes(dx, codes), mort)
    got = {r["SUBJECT_ID"]: (r["visits"], r["label"], r["split"]) for r in seqs.collect()}
    assert got == {1: ([[0], [1, 1, 2]], 0, "train"), 2: ([[1]], None, "test")}
    cells = sorted(tuple(r) for r in SEQ.visit_matrices(seqs).select("SUBJECT_ID", "visit", "code", "count").collect())
    assert cells == [(1, 0, 0, 1), (1, 1, 1, 2), (1, 1, 2, 1), (2, 0, 1, 1)]
    batches = {r["SUBJECT_ID"]: (r["batch"], r["position"], r["length"], r["padded_length"]) for r in SEQ.padded_batches(seqs).collect()}
    assert batches == {1: (0, 0, 2, 2), 2: (0, 0, 1, 1)}
    folder = str(tmp_path / "store")
    store.save_dataset(codes, seqs, folder)
    store.save_dataset(codes, seqs.where("SUBJECT_ID = 2"), folder)  # a second run replaces the first
    assert store.load_sequences(spark, folder).count() == 1
    store.save_dataset(codes, seqs, folder)
    assert store.load_sequences(spark, folder).count() == 2
    assert [r["SUBJECT_ID"] for r in store.load_sequences(spark, folder, "test").collect()] == [2]


def test_export_refuses_incomplete_predictions(spark, tmp_path):
    expected = spark.createDataFrame([(1,), (2,)], "SUBJECT_ID bigint")
    partial = spark.createDataFrame([(1, 0.3)], "SUBJECT_ID bigint, MORTALITY double")
    extra = spark.createDataFrame([(1, 0.3), (2, 0.1), (3, 0.9)], "SUBJECT_ID bigint, MORTALITY double")
    for bad in (partial, extra):
        with pytest.raises(store.IncompletePredictions):
            store.export_predictions(bad, expected, str(tmp_path / "p"))
    ok = store.export_predictions(extra.where("SUBJECT_ID < 3"), expected, str(tmp_path / "p"))
    assert sorted(tuple(r) for r in ok.collect()) == [(1, 0.3), (2, 0.1)]


def test_quoted_csv_fields_survive(spark, tmp_path):
    from cohortspark.sources.csv_scan import csv_table_scan

    (tmp_path / "t.csv").write_text('a,b,c\n1,"x ""y"" z, w",3\n2,"he said ""hi""",4\n5,6\n')
    rows = csv_table_scan(spark, str(tmp_path / "t.csv")).collect()
    assert sorted(tuple(r) for r in rows) == [("1", 'x "y" z, w', "3"), ("2", 'he said "hi"', "4")]
