"""Encounters and their codes stored so that joining them again needs no shuffle.

Every claims job joins the two largest tables by ``Encounter_ID``. Stored once in buckets of that id,
sorted inside each, the tables meet bucket by bucket where they lie.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortspark.session import num_partitions, scratch_folder
from cohortspark.sources.claims import load_diagnoses

KEY = "Encounter_ID"


def store_encounters(encounters: DataFrame, encounter_dx: DataFrame, name: str, buckets: int | None = None,
                     folder: str | None = None) -> None:
    """Write the tables ``{name}_encounters`` and ``{name}_encounter_dx`` to the session's catalog.

    ``name`` must be new. Take as many ``buckets`` as make each a good size for one task: about the
    bytes of both tables / 128 MB; by default the session's number of shuffle partitions. The files lie
    in ``folder``, or else in the shared checkpoint folder. Rows stay as they are, repeated ones and those with nulls included.
    """
    spark = encounters.sparkSession
    buckets, folder = buckets or num_partitions(spark), folder or scratch_folder(spark, name)
    for table, df in (("encounters", encounters), ("encounter_dx", encounter_dx)):
        # one task writes each bucket, so that a bucket is one sorted file
        (df.repartition(buckets, KEY).write.bucketBy(buckets, KEY).sortBy(KEY)
         .option("path", f"{folder}/{table}").saveAsTable(f"{name}_{table}"))


def load_stored_diagnoses(spark: SparkSession, name: str) -> DataFrame:
    """``load_diagnoses`` over the tables that ``store_encounters`` wrote."""
    return load_diagnoses(spark.table(f"{name}_encounters"), spark.table(f"{name}_encounter_dx"))
