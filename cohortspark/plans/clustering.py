"""Jobs that featurise members, standardise and project them, cluster them, and score purity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.functions import concepts as C
from cohortspark.operators import clustering as K
from cohortspark.operators import cohort
from cohortspark.operators import features as FE
from cohortspark.operators.scaling import FittedProjection, fit_projection, fit_scaler
from cohortspark.plans.claims import loaded_events
from cohortspark.session import cut_lineage, scratch_folder
from cohortspark.sources.csv_scan import load_concept_lists
from cohortspark.streaming.kmeans import streaming_kmeans as _streaming_kmeans


def _union(spark, data_dir):
    return FE.features_from_events(*loaded_events(spark, data_dir))


def _labels(features: DataFrame, labs: DataFrame, medications: DataFrame) -> DataFrame:
    """Phenotype labels of all members. Their codes come from the features, so encounters aren't joined again."""
    codes = features.where(F.col("kind") == "dx").select("patient_id", F.col("name").alias("code"))
    return cohort.phenotype_labels(cohort.patient_flags(codes, labs, medications))


def diagnosis_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.diagnosis_counts(loaded_events(spark, data_dir)[0])


def medication_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.medication_counts(loaded_events(spark, data_dir)[2])


def lab_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.lab_means(loaded_events(spark, data_dir)[1])


def feature_union(spark: SparkSession, data_dir: str) -> DataFrame:
    return _union(spark, data_dir)


def filtered_features(spark: SparkSession, data_dir: str, codes=C.DEFAULT_CODE_ALLOW, tests=C.DEFAULT_TEST_ALLOW,
                      drugs=C.DEFAULT_DRUG_ALLOW) -> DataFrame:
    """Allow-listed features; a list is a sequence of names or a frame from ``load_concept_list``."""
    return FE.filtered_features(_union(spark, data_dir), codes, tests, drugs)


def feature_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.feature_vocabulary(_union(spark, data_dir))


def _vectors(features: DataFrame) -> DataFrame:
    features = cut_lineage(features)
    return FE.feature_vectors(features, FE.feature_vocabulary(features))


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return _vectors(_union(spark, data_dir))


def standardize_features(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Z-scores of every member. The vocabulary and the fitted scaler are kept in ``model_dir``, a new folder."""
    folder = model_dir or scratch_folder(spark, "scaler")
    features = cut_lineage(_union(spark, data_dir))
    vectors = cut_lineage(FE.feature_vectors(features, _kept_vocabulary(features, folder)))
    scaler = fit_scaler(vectors)
    scaler.save(spark, f"{folder}/dimensions")
    return scaler.transform(vectors)


def _kept_vocabulary(features: DataFrame, folder: str) -> DataFrame:
    FE.feature_vocabulary(features).write.parquet(f"{folder}/vocabulary")
    return features.sparkSession.read.schema(FE.VOCABULARY_SCHEMA).parquet(f"{folder}/vocabulary")


def projected(features: DataFrame, model_dir: str | None = None) -> DataFrame:
    """(patient_id, pcs) for a feature table: vectors, z-scores, top ten components.

    The features are read twice, so a table that is costly to compute should be materialised first.
    The vocabulary, the scaler and the components are kept in ``model_dir``, a new folder, for
    ``project_features``.
    """
    spark = features.sparkSession
    folder = model_dir or scratch_folder(spark, "projection")
    points, fitted = fit_projection(FE.feature_vectors(features, _kept_vocabulary(features, folder)), k=10)
    fitted.save(spark, f"{folder}/dimensions")
    return points


def project_features(features: DataFrame, model_dir: str) -> DataFrame:
    """Project members with a kept vocabulary, scaler and components.

    Features unknown to the vocabulary are left out; a member who has no others still gets a row.
    """
    spark = features.sparkSession
    vocabulary = spark.read.schema(FE.VOCABULARY_SCHEMA).parquet(f"{model_dir}/vocabulary")
    known = FE.feature_vectors(features, vocabulary)
    vectors = features.select("patient_id").distinct().join(known, "patient_id", "left").select(
        "patient_id", F.coalesce("indices", F.array().cast("array<int>")).alias("indices"),
        F.coalesce("values", F.array().cast("array<double>")).alias("values"),
    )
    return FittedProjection.load(spark, f"{model_dir}/dimensions").transform(vectors)


def pca_project(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    return projected(cut_lineage(_union(spark, data_dir)), model_dir)


def new_member_projection_job(spark: SparkSession, data_dir: str, cutoff: str = "2010-01-01T00:00:00Z",
                              model_dir: str | None = None) -> DataFrame:
    """Fit scaling and components on members first seen before ``cutoff``, keep the fit, project the others."""
    folder = model_dir or scratch_folder(spark, "known-members")
    events = loaded_events(spark, data_dir)
    times = events[0].select("patient_id", "ts")
    for family in events[1:]:
        times = times.unionByName(family.select("patient_id", "ts"))
    known = F.min("ts") < F.to_timestamp(F.lit(cutoff))
    members = times.groupBy("patient_id").agg(known.alias("known"))
    features = cut_lineage(FE.features_from_events(*events).join(members, "patient_id"))
    projected(features.where("known").drop("known"), folder)
    return project_features(features.where("NOT known").drop("known"), folder)


def cohort_feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How common each code, test and drug is among cases, controls and others, and its mean there."""
    events = loaded_events(spark, data_dir)
    labels = cut_lineage(cohort.phenotype_labels(cohort.patient_flags(*events)))
    return FE.cohort_feature_profile(FE.features_from_events(*events), labels, cohort.label_counts(labels))


def kmeans_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.kmeans_clusters(pca_project(spark, data_dir))


def gmm_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.gmm_clusters(pca_project(spark, data_dir))


def streaming_kmeans(spark: SparkSession, data_dir: str, state_dir: str | None = None, initial_centres=None) -> DataFrame:
    """Cluster members batch by batch; a run with the ``state_dir`` of a stopped one resumes it."""
    points = pca_project(spark, data_dir)
    return _streaming_kmeans(points, state_dir or scratch_folder(spark, "streaming-kmeans"), initial_centres=initial_centres)


def cluster_purity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purity of the streaming k-means clustering against the phenotype labels."""
    events = loaded_events(spark, data_dir)
    features = cut_lineage(FE.features_from_events(*events))
    clusters = _streaming_kmeans(projected(features), scratch_folder(spark, "streaming-kmeans"))
    return K.cluster_purity(clusters, _labels(features, *events[1:]))


def clustering_purities(features: DataFrame, labels: DataFrame, work_dir: str) -> list[tuple[str, int, float | None]]:
    """(algorithm, members, purity) of k-means, mixture and streaming k-means; null purity without members."""
    if features.isEmpty():
        return [(algorithm, 0, None) for algorithm in ("kmeans", "gmm", "streaming_kmeans")]
    points = cut_lineage(projected(features))
    runs = {
        "kmeans": K.kmeans_clusters(points),
        "gmm": K.gmm_clusters(points),
        "streaming_kmeans": _streaming_kmeans(points, work_dir),
    }
    rows = [(algorithm, *K.cluster_purity(clusters, labels).first()) for algorithm, clusters in runs.items()]
    return rows


def compare_clusterings(features: DataFrame, labels: DataFrame, work_dir: str, codes=C.DEFAULT_CODE_ALLOW,
                        tests=C.DEFAULT_TEST_ALLOW, drugs=C.DEFAULT_DRUG_ALLOW) -> DataFrame:
    """(feature_set, algorithm, n, purity) for k-means, mixture and streaming k-means.

    Each runs on all features and on the allow-listed ones. The features are read several times.
    """
    spark = features.sparkSession
    labels = cut_lineage(labels)
    sets = {"all": features, "filtered": FE.filtered_features(features, codes, tests, drugs)}
    rows = []
    for set_name, feats in sets.items():
        rows += [(set_name, *row) for row in clustering_purities(feats, labels, f"{work_dir}/{set_name}-streaming")]
    return spark.createDataFrame(rows, "feature_set string, algorithm string, n bigint, purity double")


def clustering_comparison(spark: SparkSession, data_dir: str, codes=C.DEFAULT_CODE_ALLOW, tests=C.DEFAULT_TEST_ALLOW,
                          drugs=C.DEFAULT_DRUG_ALLOW) -> DataFrame:
    dx, labs, meds = loaded_events(spark, data_dir)
    feats = cut_lineage(FE.features_from_events(dx, labs, meds))
    return compare_clusterings(feats, _labels(feats, labs, meds), scratch_folder(spark, "clustering-comparison"), codes, tests, drugs)


def clustering_evaluation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Featurise, standardise, project, cluster three ways on two feature sets; write the purities."""
    work = scratch_folder(spark, "clustering-evaluation")
    report = clustering_comparison(spark, data_dir)
    report.write.parquet(f"{work}/purity")
    return spark.read.parquet(f"{work}/purity")


def allow_list_clustering_job(spark: SparkSession, data_dir: str, codes: str, tests: str, drugs: str) -> DataFrame:
    """Cluster members three ways on the features named in three text files; (algorithm, n, purity).

    The files hold one code, test or drug per line. ``n`` counts the members who have such a feature.
    """
    lists = cut_lineage(load_concept_lists(spark, codes, tests, drugs))
    entries = [lists.where(F.col("kind") == kind).select("name") for kind in ("dx", "lab", "med")]
    events = loaded_events(spark, data_dir)
    features = cut_lineage(FE.features_from_events(*events))
    labels = cut_lineage(_labels(features, *events[1:]))
    kept = FE.filtered_features(features, *entries)
    rows = clustering_purities(kept, labels, scratch_folder(spark, "allow-list-clustering"))
    return spark.createDataFrame(rows, "algorithm string, n bigint, purity double")
