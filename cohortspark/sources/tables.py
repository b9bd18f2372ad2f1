"""Reading the raw tables of a data folder (one Parquet file or folder per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """``{data_dir}/{name}.parquet`` as a DataFrame; pruning and filters reach the scan."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


# Declared text schemas of the raw claims exports: every column is read as text.
CLAIMS_TEXT_SCHEMAS = {
    "encounters": "Encounter_ID string, Member_ID string, Encounter_DateTime string",
    "encounter_dx": "Encounter_ID string, code string",
    "medication_orders": "Member_ID string, Order_Date string, Drug_Name string",
    "lab_results": "Member_ID string, Date_Resulted string, Result_Name string, Numeric_Result string",
}


def read_claims_as_text(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The four claims tables with every declared column cast to text."""
    out = {}
    for name, ddl in CLAIMS_TEXT_SCHEMAS.items():
        df = read_table(spark, data_dir, name)
        cols = [c.strip().split(" ")[0] for c in ddl.split(",")]
        out[name] = df.select(*[df[c].cast("string").alias(c) for c in cols])
    return out
