"""Loaders of the inpatient tables: demographics, graph events, stays and signals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SIGNAL_LENGTH = 178
SIGNAL_CLASS_NAMES = ("Seizure", "TumorArea", "HealthyArea", "EyesClosed", "EyesOpen")


def load_patients(patient: DataFrame) -> DataFrame:
    """Demographics for the graph; a missing death date becomes the empty text."""
    return patient.select(
        F.col("subject_id").cast("bigint").alias("subject_id"),
        "sex",
        "dob",
        F.coalesce(F.col("dod"), F.lit("")).alias("dod"),
    )


def load_graph_events(lab: DataFrame, diagnostic: DataFrame, medication: DataFrame) -> DataFrame:
    """Labs (non-empty value kept as text), diagnoses (with sequence) and drugs in one frame.

    No case folding or trimming; events of unknown subjects are kept.
    """
    labs = lab.where(F.col("value").isNotNull() & (F.col("value") != "")).select(
        F.lit("lab").alias("kind"),
        F.col("subject_id").cast("bigint").alias("subject_id"),
        F.col("date").cast("bigint").alias("date"),
        F.col("lab_name").alias("name"),
        F.col("value").cast("string").alias("value"),
        F.lit(None).cast("int").alias("sequence"),
    )
    dx = diagnostic.select(
        F.lit("diagnostic").alias("kind"),
        F.col("subject_id").cast("bigint").alias("subject_id"),
        F.col("date").cast("bigint").alias("date"),
        F.col("code").alias("name"),
        F.lit(None).cast("string").alias("value"),
        F.col("sequence").cast("int").alias("sequence"),
    )
    meds = medication.select(
        F.lit("medication").alias("kind"),
        F.col("subject_id").cast("bigint").alias("subject_id"),
        F.col("date").cast("bigint").alias("date"),
        F.col("med_name").alias("name"),
        F.lit(None).cast("string").alias("value"),
        F.lit(None).cast("int").alias("sequence"),
    )
    return labs.unionByName(dx).unionByName(meds)


def load_admission_tables(
    admissions: DataFrame, diagnoses_icd: DataFrame, mortality: DataFrame, split: str
) -> DataFrame:
    """One split's diagnosis rows with the stay's admission time and the patient's label.

    Codes stay text (leading zeros matter); a missing stay or label gives null.
    Stays and labels are matched by id alone, whatever split they are marked with.
    """
    dx = diagnoses_icd.where(F.col("split") == split).select(
        "SUBJECT_ID", "HADM_ID", "SEQ_NUM", F.col("ICD9_CODE").cast("string").alias("ICD9_CODE")
    )
    stays = (
        admissions.select("HADM_ID", "ADMITTIME")
        .dropDuplicates(["HADM_ID"])
    )
    labels = mortality.select("SUBJECT_ID", "MORTALITY").distinct()
    return (
        dx.join(stays, "HADM_ID", "left")
        .join(labels, "SUBJECT_ID", "left")
        .select("SUBJECT_ID", "HADM_ID", "SEQ_NUM", "ICD9_CODE", "ADMITTIME", "MORTALITY")
    )


def _signal_columns() -> list[str]:
    return [f"X{i}" for i in range(1, SIGNAL_LENGTH + 1)]


def load_signals(seizure_signals: DataFrame) -> DataFrame:
    """One row per distinct segment without a null sample: float32 signal, 0-based class."""
    cols = _signal_columns()
    complete = F.lit(True)
    for c in cols:
        complete = complete & F.col(c).isNotNull()
    return (
        seizure_signals.where(complete)
        .dropDuplicates(["sample_id"])
        .select(
            "sample_id",
            F.array(*[F.col(c) for c in cols]).cast("array<float>").alias("signal"),
            (F.col("y") - 1).cast("int").alias("label"),
            "split",
        )
    )


def signal_rejects(seizure_signals: DataFrame) -> DataFrame:
    """Distinct segments left out of ``load_signals`` because a sample is null, per split."""
    cols = _signal_columns()
    incomplete = F.lit(False)
    for c in cols:
        incomplete = incomplete | F.col(c).isNull()
    return (
        seizure_signals.where(incomplete)
        .dropDuplicates(["sample_id"])
        .groupBy("split")
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("reason", F.lit("null_sample"))
    )
