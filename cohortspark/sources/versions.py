"""Tables in a folder that a job replaces together each time it runs.

A run writes its tables beside those of earlier runs; one small row then makes them the current ones.
Readers see the old tables until that moment and never a mixture, and a run that fails changes nothing.
Earlier versions are kept; whoever owns the folder may remove them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortspark.streaming.batches import BatchTables


class TableVersions:
    """The versions of a job's tables under ``folder``, seen as they were when this was created."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.tables = spark, BatchTables(spark, folder)
        self.current = max(self.tables.commits(), default=-1)

    def path(self, name: str) -> str:
        """Where the current version of a table lies."""
        if self.current < 0:
            raise FileNotFoundError(f"no tables were published in {self.tables.folder}")
        return f"{self.tables.folder}/{name}/{self.current}/{self.tables.commits()[self.current]}"

    def read(self, name: str, schema: str | None = None) -> DataFrame:
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(self.path(name))

    def replace(self, tables: dict[str, DataFrame], partition_by: dict[str, tuple[str, ...]] | None = None) -> TableVersions:
        """Write all ``tables`` and make them the current version."""
        version = self.current + 1
        self.tables.start(version)
        for name, df in tables.items():
            self.tables.put(name, df, version, (partition_by or {}).get(name, ()))
        self.tables.commit(version)
        self.current = version
        return self
