"""Stores for built datasets and predictions: Parquet folders and a headed CSV export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.session import cut_lineage
from cohortspark.sources.versions import TableVersions

SEQUENCE_SCHEMA = "SUBJECT_ID bigint, visits array<array<int>>, label int, split string"
PREDICTION_SCHEMA = "SUBJECT_ID bigint, MORTALITY double"


def save_dataset(code_map: DataFrame, seqs: DataFrame, folder: str) -> None:
    """Write the code map and the sequences (partitioned by split), in place of those stored there before."""
    TableVersions(seqs.sparkSession, folder).replace({"code_map": code_map, "sequences": seqs}, {"sequences": ("split",)})


def load_sequences(spark: SparkSession, folder: str, split: str | None = None) -> DataFrame:
    """Reload stored sequences; with ``split`` only that partition is read."""
    df = TableVersions(spark, folder).read("sequences", SEQUENCE_SCHEMA)
    if split is not None:
        df = df.where(F.col("split") == split)
    return df.select("SUBJECT_ID", "visits", "label", "split")


def load_code_map(spark: SparkSession, folder: str) -> DataFrame:
    return TableVersions(spark, folder).read("code_map")


class IncompletePredictions(ValueError):
    """Raised when predictions and the expected patients differ."""


def export_predictions(predictions: DataFrame, expected: DataFrame, path: str) -> DataFrame:
    """Write SUBJECT_ID,MORTALITY as headed CSV, after checking the ids match ``expected`` exactly.

    Nothing is written when a patient lacks a probability, a probability names an
    unexpected patient, or a patient has two probabilities.
    """
    preds = cut_lineage(predictions.select(F.col("SUBJECT_ID").cast("bigint"), F.col("MORTALITY").cast("double")))
    found = preds.groupBy("SUBJECT_ID").agg(F.count(F.lit(1)).alias("rows"), F.count("MORTALITY").alias("values"))
    ids = expected.select(F.col("SUBJECT_ID").cast("bigint"), F.lit(True).alias("expected")).distinct()
    right = F.col("expected") & (F.col("rows") == 1) & (F.col("values") == 1)
    if not found.join(ids, "SUBJECT_ID", "full").where(~F.coalesce(right, F.lit(False))).isEmpty():
        raise IncompletePredictions("predictions do not cover exactly the expected patients")
    preds.write.option("header", True).csv(path)
    return preds.sparkSession.read.schema(PREDICTION_SCHEMA).option("header", True).csv(path)
