"""Patient feature construction: long-form features, vocabulary and sparse vectors.

Features are keyed by (kind, name) with kind dx, lab or med, so a lab and a drug
sharing a name stay distinct. Every aggregate is a ``groupBy`` with map-side
partial aggregation; the vocabulary is indexed with a range shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.functions import concepts as C
from cohortspark.session import dense_index


VOCABULARY_SCHEMA = "kind string, name string, idx int"


def diagnosis_counts(diagnoses: DataFrame) -> DataFrame:
    """Rows per (patient, code), repeated rows included, as a double."""
    return diagnoses.groupBy("patient_id", "code").agg(F.count(F.lit(1)).cast("double").alias("value"))


def medication_counts(medications: DataFrame) -> DataFrame:
    """Orders per (patient, lower-cased drug), as a double."""
    return medications.groupBy("patient_id", "medicine").agg(
        F.count(F.lit(1)).cast("double").alias("value")
    )


def lab_means(labs: DataFrame) -> DataFrame:
    """Mean numeric result per (patient, lower-cased test)."""
    return labs.groupBy("patient_id", "test_name").agg(F.avg("value").alias("value"))


def feature_union(dx_counts: DataFrame, lab_mean: DataFrame, med_counts: DataFrame) -> DataFrame:
    """Stack the three families as (patient_id, kind, name, value)."""
    return (
        dx_counts.select("patient_id", F.lit("dx").alias("kind"), F.col("code").alias("name"), "value")
        .unionByName(
            lab_mean.select("patient_id", F.lit("lab").alias("kind"), F.col("test_name").alias("name"), "value")
        )
        .unionByName(
            med_counts.select("patient_id", F.lit("med").alias("kind"), F.col("medicine").alias("name"), "value")
        )
    )


def features_from_events(diagnoses: DataFrame, labs: DataFrame, medications: DataFrame) -> DataFrame:
    return feature_union(diagnosis_counts(diagnoses), lab_means(labs), medication_counts(medications))


def filtered_features(
    features: DataFrame,
    codes=C.DEFAULT_CODE_ALLOW,
    tests=C.DEFAULT_TEST_ALLOW,
    drugs=C.DEFAULT_DRUG_ALLOW,
) -> DataFrame:
    """Features whose name is allow-listed for its kind.

    Codes compare ignoring case; tests and drugs compare exactly; nothing is trimmed.
    The lists may be Python sequences or one-column DataFrames (column ``name``),
    for example from ``load_concept_list``.
    """
    kind, name = F.col("kind"), F.col("name")
    if all(not isinstance(x, DataFrame) for x in (codes, tests, drugs)):
        keep = (
            ((kind == "dx") & F.lower(name).isin(*[c.lower() for c in codes]))
            | ((kind == "lab") & name.isin(*tests))
            | ((kind == "med") & name.isin(*drugs))
        )
        return features.where(keep)
    spark = features.sparkSession

    def as_frame(values, k, fold):
        df = values if isinstance(values, DataFrame) else spark.createDataFrame([(v,) for v in values], "name string")
        key = F.lower("name") if fold else F.col("name")
        return df.select(F.lit(k).alias("kind"), key.alias("_key")).distinct()

    allow = as_frame(codes, "dx", True).unionByName(as_frame(tests, "lab", False)).unionByName(
        as_frame(drugs, "med", False)
    )
    keyed = features.withColumn("_key", F.when(kind == "dx", F.lower(name)).otherwise(name))
    return keyed.join(allow, ["kind", "_key"], "left_semi").drop("_key")


def feature_vocabulary(features: DataFrame) -> DataFrame:
    """(kind, name, idx): idx 0..n-1 in ascending kind, then name by code point."""
    keys = features.select("kind", "name").distinct()
    return dense_index(keys, ["kind", "name"], "idx").select(
        "kind", "name", F.col("idx").cast("int").alias("idx")
    )


def feature_vectors(features: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """One sparse vector per patient: size, ascending indices and their values."""
    size = vocabulary.count()
    indexed = features.join(vocabulary, ["kind", "name"])
    return indexed.groupBy("patient_id").agg(
        F.sort_array(F.collect_list(F.struct("idx", "value"))).alias("_cells")
    ).select(
        "patient_id",
        F.lit(size).cast("int").alias("size"),
        F.transform("_cells", lambda c: c["idx"]).alias("indices"),
        F.transform("_cells", lambda c: c["value"]).alias("values"),
    )


def cohort_feature_profile(features: DataFrame, labels: DataFrame, label_totals: DataFrame) -> DataFrame:
    """(label, kind, name, patients, share, mean_value): each feature's spread over the cohorts.

    ``label_totals`` holds one row (label, patients) per cohort; each feature gets a row for each of
    them, with 0 patients and a null mean where nobody has it.
    """
    totals = {r["label"]: r["patients"] for r in label_totals.collect()}  # one row per cohort
    has = {label: F.col("label") == label for label in totals}
    per_feature = features.join(labels, "patient_id").groupBy("kind", "name").agg(
        *[F.count(F.when(has[k], True)).alias(f"n{k}") for k in totals],
        *[F.avg(F.when(has[k], F.col("value"))).alias(f"m{k}") for k in totals],
    )
    cohorts = F.array(*[
        F.struct(
            F.lit(k).cast("int").alias("label"), F.col(f"n{k}").alias("patients"),
            (F.col(f"n{k}") / F.lit(total or None)).cast("double").alias("share"), F.col(f"m{k}").alias("mean_value"),
        )
        for k, total in totals.items()
    ])
    return per_feature.select("kind", "name", F.explode(cohorts).alias("_c")).select(
        "_c.label", "kind", "name", "_c.patients", "_c.share", "_c.mean_value"
    )
