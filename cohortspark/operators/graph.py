"""The bipartite patient-concept graph as two DataFrames.

``vertices``: id, kind ('patient', 'diagnostic', 'lab', 'medication'), name, sex, dob, dod
``edges``: src, dst, kind, date, value, sequence — two opposite edges per latest event.

Patient vertices keep their subject_id as id. Concept ids are consecutive from the
largest patient id + 1 (diagnostic names, then lab names, then medication names,
each in code-point order), so they never collide with a patient id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortspark.session import dense_index, num_partitions

CONCEPT_KINDS = ("diagnostic", "lab", "medication")  # numbering order of concept vertices
PATIENT = "patient"


def patient_links(events: DataFrame) -> DataFrame:
    """Number of events and newest event per (kind, subject_id, name).

    Ties go to the greatest value, then sequence (nulls lowest). Events that are such links already,
    with their own ``events`` count, merge into links again.
    """
    count = F.sum("events") if "events" in events.columns else F.count(F.lit(1))
    newest = F.max(F.struct("date", "value", "sequence")).alias("_e")
    return events.groupBy("kind", "subject_id", "name").agg(count.alias("events"), newest).select(
        "kind", "subject_id", "name", "events", "_e.date", "_e.value", "_e.sequence"
    )


def latest_events(events: DataFrame) -> DataFrame:
    """Newest event per (kind, subject_id, name), as in ``patient_links``."""
    return patient_links(events).drop("events")


def graph_vertices(patients: DataFrame, latest: DataFrame) -> DataFrame:
    """Patient vertices (listed, then known only from events) and numbered concept vertices."""
    listed = patients.select(
        F.col("subject_id").alias("id"), F.lit(PATIENT).alias("kind"), F.lit(None).cast("string").alias("name"),
        "sex", "dob", "dod",
    )
    unlisted = (
        latest.select(F.col("subject_id").alias("id")).distinct()
        .join(patients.select(F.col("subject_id").alias("id")), "id", "left_anti")
        .select("id", F.lit(PATIENT).alias("kind"), *[F.lit(None).cast("string").alias(c) for c in ("name", "sex", "dob", "dod")])
    )
    patient_vertices = listed.unionByName(unlisted)
    top = patient_vertices.agg(F.max("id")).first()[0]
    start = 0 if top is None else int(top) + 1
    kind_rank = F.when(F.col("kind") == CONCEPT_KINDS[0], 0).when(F.col("kind") == CONCEPT_KINDS[1], 1).otherwise(2)
    concepts = latest.select("kind", "name").distinct().withColumn("_kind_rank", kind_rank)
    numbered = dense_index(concepts, ["_kind_rank", "name"], "id", start=start).select(
        "id", "kind", "name", *[F.lit(None).cast("string").alias(c) for c in ("sex", "dob", "dod")]
    )
    return patient_vertices.unionByName(numbered)


def graph_edges(latest: DataFrame, vertices: DataFrame) -> DataFrame:
    """patient -> concept and concept -> patient for every latest event, both carrying it."""
    concepts = vertices.where(F.col("kind") != PATIENT).select(F.col("id").alias("cid"), "kind", "name")
    linked = latest.join(concepts, ["kind", "name"])
    pair = F.array(
        F.struct(F.col("subject_id").alias("src"), F.col("cid").alias("dst")),
        F.struct(F.col("cid").alias("src"), F.col("subject_id").alias("dst")),
    )
    return linked.select(F.explode(pair).alias("_p"), "kind", "date", "value", "sequence").select(
        "_p.src", "_p.dst", "kind", "date", "value", "sequence"
    )


def source_salts(edges: DataFrame, partitions: int) -> dict[int, int]:
    """Number of salt buckets for each source that holds more than 1/partitions of all edges.

    At most ``partitions`` sources can exceed that share, so the result is small by construction.
    """
    degree = edges.groupBy("src").agg(F.count(F.lit(1)).alias("deg"))
    total = degree.agg(F.sum("deg")).first()[0] or 0
    share = max(1, int(total) // max(1, partitions))
    hot = degree.where(F.col("deg") > share).select("src", F.ceil(F.col("deg") / share).cast("int").alias("salts"))
    return {int(r["src"]): int(r["salts"]) for r in hot.collect()}


def salt_count(salts: dict[int, int]) -> Column:
    """How many buckets the edges of ``src`` are spread over."""
    if not salts:
        return F.lit(1)
    return F.coalesce(F.element_at(F.create_map(*[F.lit(x) for pair in salts.items() for x in pair]), F.col("src")), F.lit(1))


def transition_weights(edges: DataFrame) -> DataFrame:
    """weight = 1 / out-degree of src for every edge.

    Edges of very common concepts meet their degree in several salt buckets, not in one task.
    """
    buckets = salt_count(source_salts(edges, num_partitions(edges.sparkSession)))
    degree = edges.groupBy("src").agg(F.count(F.lit(1)).alias("_deg")).select(
        "src", "_deg", F.explode(F.sequence(F.lit(0), buckets - 1)).alias("_salt")
    )
    salted = edges.select("src", "dst", F.pmod(F.xxhash64("dst"), buckets).cast("int").alias("_salt"))
    return salted.join(degree, ["src", "_salt"]).select("src", "dst", (F.lit(1.0) / F.col("_deg")).alias("weight"))


def out_degrees(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    degree = edges.groupBy("src").agg(F.count(F.lit(1)).alias("out_degree"))
    return vertices.select("id", "kind", "name").join(degree, vertices["id"] == degree["src"], "left").select(
        "id", "kind", "name", F.coalesce("out_degree", F.lit(0)).cast("bigint").alias("out_degree")
    )


def patient_neighbor_sets(patients: DataFrame, edges: DataFrame) -> DataFrame:
    """(subject_id, ascending concept ids, n) for every listed patient; empty when no edges."""
    ids = patients.select("subject_id")
    from_patients = edges.where(F.col("src") < F.col("dst"))  # concepts have the larger ids
    out = from_patients.join(ids, from_patients["src"] == ids["subject_id"], "left_semi")
    sets = out.groupBy(F.col("src").alias("subject_id")).agg(F.sort_array(F.collect_set("dst")).alias("concepts"))
    joined = ids.join(sets, "subject_id", "left")
    concepts = F.coalesce(F.col("concepts"), F.array().cast("array<bigint>"))
    return joined.select("subject_id", concepts.alias("concepts"), F.size(concepts).alias("n"))
