"""Streaming ingestion of the raw claims tables into one canonical event table.

One Structured Streaming query reads the four raw tables as file streams (no
watermark, so late rows are never dropped) and hands each micro-batch to a
``foreachBatch`` sink. The sink's tables become visible batch by batch, and a batch
replayed after a restart is skipped if it had finished: together with the query
checkpoint, each row lands exactly once.

Diagnosis codes need their encounter. Encounters are kept (first copy of each id)
as a table; codes of a batch join every encounter seen so far, and codes still
without an encounter wait in a pending table until a later batch brings it. While
they wait, the quarantine lists them as ``unknown_encounter``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.sources import claims
from cohortspark.sources.tables import CLAIMS_TEXT_SCHEMAS
from cohortspark.streaming.batches import BatchTables

EVENT_SCHEMA = "kind string, patient_id string, ts timestamp, name string, value double"
REJECT_SCHEMA = "source string, reason string, row string"
_FIELDS = ("c1", "c2", "c3", "c4")


def _columns(table: str) -> list[str]:
    return [c.strip().split(" ")[0] for c in CLAIMS_TEXT_SCHEMAS[table].split(",")]


def _to_common(df: DataFrame, table: str) -> DataFrame:
    cols = _columns(table)
    fields = [F.col(c).cast("string").alias(_FIELDS[i]) for i, c in enumerate(cols)]
    fields += [F.lit(None).cast("string").alias(f) for f in _FIELDS[len(cols):]]
    return df.select(F.lit(table).alias("source"), *fields)


def _from_common(df: DataFrame, table: str) -> DataFrame:
    return df.where(F.col("source") == table).select(
        *[F.col(_FIELDS[i]).alias(c) for i, c in enumerate(_columns(table))]
    )


class ClaimsIngest:
    """Applies micro-batches of raw claims rows to the tables under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.tables = BatchTables(spark, folder)

    def _raw(self, name: str, table: str) -> DataFrame:
        return self.tables.table(name, CLAIMS_TEXT_SCHEMAS[table])

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if not self.tables.start(batch_id):
            return
        batch = batch.cache()
        known = self._raw("encounters", "encounters")
        arrived = _from_common(batch, "encounters").dropDuplicates(["Encounter_ID"])
        fresh = arrived.join(known.select("Encounter_ID"), "Encounter_ID", "left_anti").cache()
        self.tables.put("encounters", fresh, batch_id)
        seen = known.unionByName(fresh)

        codes = _from_common(batch, "encounter_dx")
        named = codes.where(F.col("code").isNotNull())
        waiting = self._raw("pending_codes", "encounter_dx")
        self.tables.put("pending_codes", named.join(seen.select("Encounter_ID"), "Encounter_ID", "left_anti"), batch_id)

        dx = claims.load_diagnoses(seen, codes).unionByName(claims.load_diagnoses(fresh, waiting))
        labs = claims.load_labs(_from_common(batch, "lab_results"))
        meds = claims.load_medications(_from_common(batch, "medication_orders"))
        events = (
            dx.select(F.lit("dx").alias("kind"), "patient_id", "ts", F.col("code").alias("name"), F.lit(None).cast("double").alias("value"))
            .unionByName(labs.select(F.lit("lab").alias("kind"), "patient_id", "ts", F.col("test_name").alias("name"), "value"))
            .unionByName(meds.select(F.lit("med").alias("kind"), "patient_id", "ts", F.col("medicine").alias("name"), F.lit(None).cast("double").alias("value")))
        )
        self.tables.put("events", events, batch_id)

        matched = named.join(seen.select("Encounter_ID"), "Encounter_ID", "left_semi").unionByName(
            waiting.join(fresh.select("Encounter_ID"), "Encounter_ID", "left_semi")
        )
        rejects = claims.rejected_rows({
            "encounters": seen,
            "encounter_dx": matched.unionByName(codes.where(F.col("code").isNull())),
            "lab_results": _from_common(batch, "lab_results"),
            "medication_orders": _from_common(batch, "medication_orders"),
        })
        self.tables.put("rejects", rejects, batch_id)
        self.tables.commit(batch_id)
        batch.unpersist()
        fresh.unpersist()

    def events(self) -> DataFrame:
        return self.tables.table("events", EVENT_SCHEMA)

    def unmatched_codes(self) -> DataFrame:
        """Codes still waiting for an encounter."""
        encounters = self._raw("encounters", "encounters").select("Encounter_ID")
        return self._raw("pending_codes", "encounter_dx").join(encounters, "Encounter_ID", "left_anti")

    def quarantine(self) -> DataFrame:
        """(source, reason, row) of every rejected row so far.

        Codes without an encounter are among them until a later batch brings it.
        """
        waiting = claims.diagnosis_rejects(self._raw("encounters", "encounters"), self.unmatched_codes())
        return self.tables.table("rejects", REJECT_SCHEMA).unionByName(claims.as_rejects(waiting))


def raw_streams(spark: SparkSession, folder: str, tables=tuple(CLAIMS_TEXT_SCHEMAS),
                files_per_trigger: int | None = None) -> DataFrame:
    """Union of the raw claims file streams of ``folder`` (files named ``{table}*.parquet``)."""
    parts = []
    for table in tables:
        reader = spark.readStream.schema(CLAIMS_TEXT_SCHEMAS[table]).option("pathGlobFilter", f"{table}*.parquet")
        if files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", files_per_trigger)
        parts.append(_to_common(reader.parquet(folder), table))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ingest_claims_stream(spark: SparkSession, source_folder: str, folder: str,
                         files_per_trigger: int | None = None) -> DataFrame:
    """Process everything available now (resuming from the checkpoint) and return the events."""
    sink = ClaimsIngest(spark, folder)
    query = (
        raw_streams(spark, source_folder, files_per_trigger=files_per_trigger)
        .writeStream.foreachBatch(lambda df, batch_id: sink.apply(df, batch_id))
        .option("checkpointLocation", f"{folder.rstrip('/')}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return sink.events()
