"""Jobs over the inpatient graph tables: build the patient-concept graph, walk it, compare patients."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.operators import affinity
from cohortspark.operators import graph as G
from cohortspark.operators import random_walk as RW
from cohortspark.operators import similarity as SIM
from cohortspark.session import cut_lineage, scratch_folder
from cohortspark.sources import inpatient
from cohortspark.sources.tables import read_table
from cohortspark.sources.versions import TableVersions


def load_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    return inpatient.load_patients(read_table(spark, data_dir, "patient"))


def load_graph_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return inpatient.load_graph_events(
        read_table(spark, data_dir, "lab"),
        read_table(spark, data_dir, "diagnostic"),
        read_table(spark, data_dir, "medication"),
    )


def latest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.latest_events(load_graph_events(spark, data_dir))


class Graph:
    """Patients, latest events, vertices and edges of one data folder, built once."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.patients = load_patients(spark, data_dir)
        self.latest = cut_lineage(latest_events(spark, data_dir))
        self.vertices = G.graph_vertices(self.patients, self.latest)

    @cached_property
    def edges(self) -> DataFrame:
        return cut_lineage(G.graph_edges(self.latest, self.vertices))

    def weights(self) -> DataFrame:
        return G.transition_weights(self.edges)

    def neighbor_sets(self) -> DataFrame:
        return G.patient_neighbor_sets(self.patients, self.edges)

    def source(self, source: int | None) -> int:
        if source is None:
            return RW.default_source(self.patients)
        RW.check_source(self.patients, source)
        return int(source)


def graph_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    return Graph(spark, data_dir).vertices


def graph_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return Graph(spark, data_dir).edges


def transition_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return Graph(spark, data_dir).weights()


def patient_neighbor_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    return Graph(spark, data_dir).neighbor_sets()


def random_walk_scores(spark: SparkSession, data_dir: str, source: int | None = None,
                       alpha: float = RW.ALPHA, steps: int = RW.STEPS) -> DataFrame:
    g = Graph(spark, data_dir)
    return RW.random_walk_scores(g.vertices, g.weights(), g.source(source), alpha, steps)


def random_walk_top_k(spark: SparkSession, data_dir: str, source: int | None = None,
                      alpha: float = RW.ALPHA, steps: int = RW.STEPS) -> DataFrame:
    g = Graph(spark, data_dir)
    src = g.source(source)
    scores = RW.random_walk_scores(g.vertices, g.weights(), src, alpha, steps)
    return RW.random_walk_top_k(g.patients, scores, src)


def jaccard_top_k(spark: SparkSession, data_dir: str, source: int | None = None) -> DataFrame:
    g = Graph(spark, data_dir)
    return SIM.jaccard_top_k(g.neighbor_sets(), g.source(source))


def jaccard_all_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return SIM.all_pairs(Graph(spark, data_dir).neighbor_sets())


def jaccard_similar_pairs(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    return SIM.similar_pairs(Graph(spark, data_dir).neighbor_sets(), threshold)


def approx_jaccard_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return SIM.approx_similar_pairs(Graph(spark, data_dir).neighbor_sets())


def jaccard_top_k_all_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    return SIM.top_k_all_patients(Graph(spark, data_dir).neighbor_sets())


def power_iteration_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of all listed patients by the Jaccard similarity of their concepts."""
    return affinity.power_iteration_clusters(Graph(spark, data_dir).neighbor_sets())


def patient_graph_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load patients and events, keep the latest event per patient and concept, write the graph.

    The vertex and edge tables replace those of an earlier run in ``out_dir``. Returns each written
    vertex with its out-degree.
    """
    g = Graph(spark, data_dir)
    tables = TableVersions(spark, out_dir or scratch_folder(spark, "patient-graph"))
    tables.replace({"vertices": g.vertices, "edges": g.edges})
    return G.out_degrees(tables.read("vertices"), tables.read("edges"))


def graph_similarity_job(spark: SparkSession, data_dir: str, source: int | None = None) -> DataFrame:
    """One patient's ten most similar patients by Jaccard overlap and by random walk, side by side."""
    g = Graph(spark, data_dir)
    src = g.source(source)
    jac = SIM.jaccard_top_k(g.neighbor_sets(), src).select(
        F.lit("jaccard").alias("method"), "rank", "subject_id", F.col("similarity").alias("score")
    )
    walk = RW.random_walk_top_k(g.patients, RW.random_walk_scores(g.vertices, g.weights(), src), src).select(
        F.lit("random_walk").alias("method"), "rank", "subject_id", "score"
    )
    return jac.unionByName(walk)
