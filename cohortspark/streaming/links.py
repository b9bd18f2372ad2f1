"""The links of the patient-concept graph, kept current while events stream in.

Each micro-batch is reduced to one row per link: its number of events and the newest of them. Such
rows merge in any order, so the links so far are the merged rows of all finished batches. A replayed
batch is written again and counts once (see ``BatchTables``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortspark.operators.graph import patient_links
from cohortspark.sources.inpatient import load_graph_events
from cohortspark.streaming.batches import BatchTables

LINK_SCHEMA = "kind string, subject_id bigint, name string, events bigint, date bigint, value string, sequence int"
EVENT_TABLES = {
    "lab": "subject_id bigint, date bigint, lab_name string, value string",
    "diagnostic": "subject_id bigint, date bigint, code string, sequence int",
    "medication": "subject_id bigint, date bigint, med_name string",
}


class LinkTable:
    """The links under ``folder``, updated batch by batch."""

    def __init__(self, spark: SparkSession, folder: str):
        self.tables = BatchTables(spark, folder)

    def apply(self, events: DataFrame, batch_id: int) -> None:
        if self.tables.start(batch_id):
            self.tables.put("links", patient_links(events), batch_id)
            self.tables.commit(batch_id)

    def links(self) -> DataFrame:
        """(kind, subject_id, name, events, date, value, sequence) over all finished batches."""
        return patient_links(self.tables.table("links", LINK_SCHEMA))


def event_streams(spark: SparkSession, folder: str, files_per_trigger: int | None = None) -> DataFrame:
    """Graph events of the files ``{table}.parquet`` and ``{table}-*.parquet`` in ``folder``, as a stream."""
    limit = {"maxFilesPerTrigger": files_per_trigger} if files_per_trigger else {}
    return load_graph_events(*[
        spark.readStream.schema(schema).options(**limit).parquet(f"{folder.rstrip('/')}/{table}{{,-*}}.parquet")
        for table, schema in EVENT_TABLES.items()
    ])


def update_links(spark: SparkSession, source_folder: str, folder: str, files_per_trigger: int | None = None) -> DataFrame:
    """Apply all events that have arrived since the last run on ``folder``; return the links."""
    table = LinkTable(spark, folder)
    query = (
        event_streams(spark, source_folder, files_per_trigger)
        .writeStream.foreachBatch(table.apply)
        .option("checkpointLocation", f"{folder.rstrip('/')}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return table.links()
