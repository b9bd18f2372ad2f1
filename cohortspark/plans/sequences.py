"""Jobs that turn stays into visit sequences for the mortality model and store them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.operators import sequences as SEQ
from cohortspark.session import cut_lineage, scratch_folder
from cohortspark.sources import inpatient, store
from cohortspark.sources.tables import read_table
from cohortspark.sources.versions import TableVersions


def _tables(spark: SparkSession, data_dir: str):
    return (
        read_table(spark, data_dir, "admissions"),
        read_table(spark, data_dir, "diagnoses_icd"),
        read_table(spark, data_dir, "mortality"),
    )


def load_admission_tables(spark: SparkSession, data_dir: str, split: str = "train") -> DataFrame:
    return inpatient.load_admission_tables(*_tables(spark, data_dir), split=split)


def code_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return SEQ.code_map(read_table(spark, data_dir, "diagnoses_icd"))


def visit_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    dx = read_table(spark, data_dir, "diagnoses_icd")
    return SEQ.visit_codes(dx, SEQ.code_map(dx))


def split_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sequences of all three splits, encoded with the one training code map."""
    return build_split_datasets(*_tables(spark, data_dir))[1]


def patient_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training patients' sequences."""
    adm, dx, mort = _tables(spark, data_dir)
    return SEQ.sequences(adm.where(F.col("split") == "train"), SEQ.visit_codes(dx, SEQ.code_map(dx)), mort)


def visit_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    return SEQ.visit_matrices(split_datasets(spark, data_dir))


def padded_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    return SEQ.padded_batches(split_datasets(spark, data_dir))


def build_split_datasets(admissions: DataFrame, diagnoses_icd: DataFrame, mortality: DataFrame):
    """(code map, sequences of all splits), encoded with the one training code map in one pass."""
    codes = cut_lineage(SEQ.code_map(diagnoses_icd))
    return codes, SEQ.sequences(admissions, SEQ.visit_codes(diagnoses_icd, codes), mortality)


def dataset_store(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Write the code map and the split sequences, then read the sequences back."""
    folder = folder or scratch_folder(spark, "mortality-dataset")
    store.save_dataset(*build_split_datasets(*_tables(spark, data_dir)), folder)
    return store.load_sequences(spark, folder)


def mortality_dataset_job(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Build the training code map and all splits' sequences, and store them for training."""
    return dataset_store(spark, data_dir, folder)


def visit_batch_export_job(spark: SparkSession, data_dir: str, binary: bool = True, folder: str | None = None) -> DataFrame:
    """Write each split's training batches of padded visit-by-code matrices, and return them."""
    codes, seqs = build_split_datasets(*_tables(spark, data_dir))
    batches = SEQ.visit_batches(cut_lineage(seqs), codes.count(), binary)
    tables = TableVersions(spark, folder or scratch_folder(spark, "visit-batches")).replace({"batches": batches}, {"batches": ("split",)})
    return tables.read("batches", batches.schema).select(*batches.columns)
