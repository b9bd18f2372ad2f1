"""Jobs over the outpatient claims tables: cleaning, loading and diabetes cohorts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.functions.parsing import event_time, icd9_category, us_number
from cohortspark.operators import cohort
from cohortspark.session import cut_lineage, scratch_folder
from cohortspark.sources import claims
from cohortspark.sources.tables import read_claims_as_text, read_table
from cohortspark.sources.versions import TableVersions


def loaded_events(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(diagnoses, labs, medications) loaded from a data folder."""
    enc = read_table(spark, data_dir, "encounters")
    dx = read_table(spark, data_dir, "encounter_dx")
    return (
        claims.load_diagnoses(enc, dx),
        claims.load_labs(read_table(spark, data_dir, "lab_results")),
        claims.load_medications(read_table(spark, data_dir, "medication_orders")),
    )


def flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort.patient_flags(*loaded_events(spark, data_dir))


def clean_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct event-time text of the claims tables with its parsed instant."""
    texts = (
        read_table(spark, data_dir, "encounters").select(F.col("Encounter_DateTime").alias("text"))
        .unionByName(read_table(spark, data_dir, "medication_orders").select(F.col("Order_Date").alias("text")))
        .unionByName(read_table(spark, data_dir, "lab_results").select(F.col("Date_Resulted").alias("text")))
        .where(F.col("text").isNotNull())
        .distinct()
    )
    return texts.select("text", event_time("text").alias("ts"))


def clean_numeric_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct lab result text with its leading US-format number."""
    texts = (
        read_table(spark, data_dir, "lab_results")
        .select(F.col("Numeric_Result").alias("text"))
        .where(F.col("text").isNotNull())
        .distinct()
    )
    return texts.select("text", us_number("text").alias("value"))


def icd9_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct undotted stay code with its ICD-9 category."""
    codes = (
        read_table(spark, data_dir, "diagnoses_icd")
        .select(F.col("ICD9_CODE").cast("string").alias("code"))
        .where(F.col("code").isNotNull())
        .distinct()
    )
    return codes.select("code", icd9_category("code").alias("category"))


def load_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    return loaded_events(spark, data_dir)[0]


def load_labs(spark: SparkSession, data_dir: str) -> DataFrame:
    return claims.load_labs(read_table(spark, data_dir, "lab_results"))


def load_medications(spark: SparkSession, data_dir: str) -> DataFrame:
    return claims.load_medications(read_table(spark, data_dir, "medication_orders"))


def patient_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort.patient_universe(*loaded_events(spark, data_dir))


def concept_set_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort.concept_set_flags(flags(spark, data_dir))


def first_exposure_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort.first_exposure_order(load_medications(spark, data_dir))


def case_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type-2 cases; labs cannot make or unmake a case, so that table is not read."""
    enc, dx, meds = (read_table(spark, data_dir, n) for n in ("encounters", "encounter_dx", "medication_orders"))
    return cohort.case_cohort(cohort.exposure_flags(claims.load_diagnoses(enc, dx), claims.load_medications(meds)))


def abnormal_lab_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort.abnormal_lab_patients(load_labs(spark, data_dir))


def control_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort.control_cohort(flags(spark, data_dir))


def phenotype_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort.phenotype_labels(flags(spark, data_dir))


def cohort_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort.label_counts(phenotype_labels(spark, data_dir))


def quarantine_bad_events(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every rejected raw claims row with its reason; count them per source and reason."""
    folder = out_dir or scratch_folder(spark, "quarantine")
    tables = {
        n: read_table(spark, data_dir, n)
        for n in ("encounters", "encounter_dx", "medication_orders", "lab_results")
    }
    rejected = claims.rejected_rows(tables)
    rejected.write.partitionBy("source").parquet(f"{folder}/rows")
    written = spark.read.schema(rejected.schema).parquet(f"{folder}/rows")  # there may be no file at all
    return written.groupBy("source", "reason").agg(F.count(F.lit(1)).alias("rows"))


def claims_event_load_job(spark: SparkSession, data_dir: str, time_pattern: str | None = None, on_error: str = "null",
                          out_dir: str | None = None) -> DataFrame:
    """Write all claims events as one typed table, in place of an earlier one in ``out_dir``, and return it.

    ``on_error`` says what happens to a row with an unreadable time or number: ``null`` keeps it with
    that field null, ``drop`` leaves it out, ``fail`` raises ``UnreadableEvents`` before anything is
    written. ``time_pattern`` is a datetime pattern of Spark's for exports that aren't in ISO-8601.
    """
    if on_error not in ("fail", "drop", "null"):
        raise ValueError(f"on_error must be fail, drop or null, not {on_error!r}")
    events = claims.typed_events(read_claims_as_text(spark, data_dir), time_pattern)
    if on_error == "fail" and not events.where("unreadable").isEmpty():
        raise claims.UnreadableEvents("a time or a number of the claims tables can't be read")
    if on_error == "drop":
        events = events.where(~F.col("unreadable"))
    events = events.drop("unreadable")
    tables = TableVersions(spark, out_dir or scratch_folder(spark, "claims-events")).replace({"events": events})
    return tables.read("events", events.schema)


def cohort_labeling_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Raw claims tables (as text) -> quarantined rejects, labels, and counts per label.

    Rejected rows are written with their reason and never stop the job. The three tables replace
    those of an earlier run in ``out_dir``. Returns the written labels.
    """
    tables = TableVersions(spark, out_dir or scratch_folder(spark, "cohort-labels"))
    raw = read_claims_as_text(spark, data_dir)
    events = (
        claims.load_diagnoses(raw["encounters"], raw["encounter_dx"]),
        claims.load_labs(raw["lab_results"]),
        claims.load_medications(raw["medication_orders"]),
    )
    labels = cut_lineage(cohort.phenotype_labels(cohort.patient_flags(*events)))
    tables.replace({"quarantine": claims.rejected_rows(raw), "labels": labels, "label_counts": cohort.label_counts(labels)})
    return tables.read("labels")


def case_path_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many type-2 cases qualify by each drug path (a, b, c)."""
    return cohort.case_path_counts(case_cohort(spark, data_dir))
