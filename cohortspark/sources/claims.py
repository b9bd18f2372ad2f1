"""Loaders of the outpatient claims tables into canonical event frames.

``diagnoses``: patient_id, encounter_id, ts, code
``labs``: patient_id, ts, test_name, value
``medications``: patient_id, ts, medicine

Every loader has a matching ``*_rejects`` frame giving each dropped raw row the
first reason that applies, so kept + rejected rows always equal the raw count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortspark.functions.parsing import event_time, time_by_pattern, us_number


def _unique_encounters(encounters: DataFrame) -> DataFrame:
    # Rows sharing an Encounter_ID are identical copies, so a plain distinct keeps
    # one per id; unlike keeping the first row per id it stays a hash aggregate.
    return encounters.select("Encounter_ID", "Member_ID", "Encounter_DateTime").distinct()


def _diagnosis_candidates(encounters: DataFrame, encounter_dx: DataFrame) -> DataFrame:
    enc = _unique_encounters(encounters).select(
        "Encounter_ID",
        F.col("Member_ID").alias("patient_id"),
        event_time("Encounter_DateTime").alias("ts"),
        F.lit(True).alias("_known"),
    )
    dx = encounter_dx.select("Encounter_ID", "code")
    return dx.join(enc, "Encounter_ID", "left")


def _diagnosis_reason(c: DataFrame) -> Column:
    return (
        F.when(F.col("code").isNull(), "null_code")
        .when(F.col("_known").isNull(), "unknown_encounter")
        .when(F.col("patient_id").isNull(), "null_member")
        .when(F.col("ts").isNull(), "bad_time")
    )


def load_diagnoses(encounters: DataFrame, encounter_dx: DataFrame) -> DataFrame:
    """Each encounter code with its encounter's member and instant.

    Inner join on Encounter_ID; codes keep case and spaces; repeated code rows stay.
    Rows with a null member, null code or unparsable time are left out.
    """
    # Copies are identical, so filtering before the de-duplication is equivalent
    # and keeps the filter next to the scan.
    usable = encounters.where(
        F.col("Member_ID").isNotNull() & event_time("Encounter_DateTime").isNotNull()
    )
    enc = _unique_encounters(usable).select(
        "Encounter_ID",
        F.col("Member_ID").alias("patient_id"),
        event_time("Encounter_DateTime").alias("ts"),
    )
    dx = encounter_dx.where(F.col("code").isNotNull()).select("Encounter_ID", "code")
    # Encounters are few beside their codes and spread evenly, so hashing them spares sorting all codes.
    return dx.join(enc.hint("shuffle_hash"), "Encounter_ID", "inner").select(
        "patient_id", F.col("Encounter_ID").alias("encounter_id"), "ts", "code"
    )


def diagnosis_rejects(encounters: DataFrame, encounter_dx: DataFrame) -> DataFrame:
    """Rejected encounter_dx rows with their reason (all raw columns kept)."""
    c = _diagnosis_candidates(encounters, encounter_dx)
    return c.select(
        F.lit("encounter_dx").alias("source"),
        _diagnosis_reason(c).alias("reason"),
        "Encounter_ID",
        "code",
    ).where(F.col("reason").isNotNull())


def load_labs(lab_results: DataFrame) -> DataFrame:
    """Lab events with lower-cased test name, instant and parsed numeric value.

    Rows without a number (null, junk or NaN) or with an unparsable time are left out.
    """
    typed = lab_results.select(
        F.col("Member_ID").alias("patient_id"),
        event_time("Date_Resulted").alias("ts"),
        F.lower("Result_Name").alias("test_name"),
        us_number("Numeric_Result").alias("value"),
    )
    return typed.where(
        F.col("ts").isNotNull() & F.col("value").isNotNull() & ~F.isnan("value")
    )


def lab_rejects(lab_results: DataFrame) -> DataFrame:
    value = us_number("Numeric_Result")
    reason = (
        F.when(F.col("Numeric_Result").isNull(), "null_value")
        .when(value.isNull() | F.isnan(value), "bad_value")
        .when(event_time("Date_Resulted").isNull(), "bad_time")
    )
    return lab_results.select(
        F.lit("lab_results").alias("source"), reason.alias("reason"), *lab_results.columns
    ).where(F.col("reason").isNotNull())


def load_medications(medication_orders: DataFrame) -> DataFrame:
    """Drug orders with the lower-cased name (spaces kept) and instant."""
    typed = medication_orders.select(
        F.col("Member_ID").alias("patient_id"),
        event_time("Order_Date").alias("ts"),
        F.lower("Drug_Name").alias("medicine"),
    )
    return typed.where(F.col("medicine").isNotNull() & F.col("ts").isNotNull())


def medication_rejects(medication_orders: DataFrame) -> DataFrame:
    reason = F.when(F.col("Drug_Name").isNull(), "null_drug").when(
        event_time("Order_Date").isNull(), "bad_time"
    )
    return medication_orders.select(
        F.lit("medication_orders").alias("source"), reason.alias("reason"), *medication_orders.columns
    ).where(F.col("reason").isNotNull())


def typed_events(tables: dict[str, DataFrame], time_pattern: str | None = None) -> DataFrame:
    """(kind, patient_id, ts, name, value, unreadable) of all codes, lab results and drug orders.

    ``unreadable`` marks rows whose time or number can't be read; the field is then null. Codes without
    a known encounter and member, orders without a drug, and results that are null, empty or NaN are
    no events. ``time_pattern`` replaces the ISO-8601 forms of ``event_time``.
    """

    def instant(text: str) -> Column:
        return event_time(text) if time_pattern is None else time_by_pattern(text, time_pattern)

    no_value = F.lit(None).cast("double").alias("value")
    encounters = _unique_encounters(tables["encounters"].where(F.col("Member_ID").isNotNull())).select(
        "Encounter_ID", F.col("Member_ID").alias("patient_id"), instant("Encounter_DateTime").alias("ts")
    )
    dx = tables["encounter_dx"].where(F.col("code").isNotNull()).join(encounters, "Encounter_ID").select(
        F.lit("dx").alias("kind"), "patient_id", "ts", F.col("code").alias("name"), no_value
    )
    labs = tables["lab_results"].where(~F.col("Numeric_Result").isin("", "NaN")).select(
        F.lit("lab").alias("kind"), F.col("Member_ID").alias("patient_id"), instant("Date_Resulted").alias("ts"),
        F.lower("Result_Name").alias("name"), us_number("Numeric_Result").alias("value"),
    )
    meds = tables["medication_orders"].where(F.col("Drug_Name").isNotNull()).select(
        F.lit("med").alias("kind"), F.col("Member_ID").alias("patient_id"), instant("Order_Date").alias("ts"),
        F.lower("Drug_Name").alias("name"), no_value,
    )
    no_number = (F.col("kind") == "lab") & F.col("value").isNull()
    return dx.unionByName(labs).unionByName(meds).withColumn("unreadable", F.col("ts").isNull() | no_number)


class UnreadableEvents(ValueError):
    """Raised when a load that must not meet unreadable times or numbers meets one."""


def as_rejects(rows: DataFrame) -> DataFrame:
    """(source, reason, row): the raw columns of rejected rows as JSON."""
    raw = [c for c in rows.columns if c not in ("source", "reason")]
    return rows.select("source", "reason", F.to_json(F.struct(*raw)).alias("row"))


def rejected_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """All rejected raw claims rows as (source, reason, row json)."""
    parts = [
        diagnosis_rejects(tables["encounters"], tables["encounter_dx"]),
        medication_rejects(tables["medication_orders"]),
        lab_rejects(tables["lab_results"]),
    ]
    keyed = [as_rejects(p) for p in parts]
    out = keyed[0]
    for p in keyed[1:]:
        out = out.unionByName(p)
    return out
