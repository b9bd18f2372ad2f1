"""Text exports: headed comma-separated tables and one-entry-per-line lists."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.sources.quoted_lines import quoted_records


def view_name_for(path: str) -> str:
    """The path's last component with a trailing .csv removed (encounters.csv -> encounters)."""
    last = os.path.basename(path.rstrip("/"))
    return last[: -len(".csv")] if last.lower().endswith(".csv") else last


def csv_table_scan(spark: SparkSession, path: str, name: str | None = None, multi_line: bool = False) -> DataFrame:
    """Read a headed CSV export as text columns, drop malformed lines, register a temp view.

    Every column is parsed even if a query needs few: only then does Spark see that a line has too
    many or too few fields. ``multi_line`` accepts line breaks inside quotes. Such files are also read by
    several tasks, after one more scan that counts their quotes (see ``quoted_records``).
    """
    header = spark.read.options(header=True, multiLine=multi_line, escape='"').csv(path).columns
    schema = ", ".join(f"`{c}` string" for c in header)
    if multi_line:
        malformed = "_malformed_record"
        options = {"escape": '"', "multiLine": "true", "mode": "PERMISSIVE", "columnNameOfCorruptRecord": malformed}
        fields = F.from_csv("record", f"{schema}, `{malformed}` string", options).alias("fields")
        table = quoted_records(spark, path).select(fields).select("fields.*").where(F.col(malformed).isNull()).drop(malformed)
    else:
        table = spark.read.schema(schema).options(header=True, mode="DROPMALFORMED", escape='"', columnPruning=False).csv(path)
    table.createOrReplaceTempView(name or view_name_for(path))
    return table


def load_concept_list(spark: SparkSession, path: str) -> DataFrame:
    """The distinct lines of an allow-list in lower case, otherwise unchanged, as a one-column ``name`` frame.

    An empty line is the entry ''.
    """
    return spark.read.text(path).select(F.lower("value").alias("name")).distinct()


def load_concept_lists(spark: SparkSession, codes: str, tests: str, drugs: str) -> DataFrame:
    """(kind, name) of the allow-lists of codes (dx), tests (lab) and drugs (med) at three paths."""
    dx, lab, med = (load_concept_list(spark, path).select(F.lit(kind).alias("kind"), "name")
                    for kind, path in (("dx", codes), ("lab", tests), ("med", drugs)))
    return dx.unionByName(lab).unionByName(med)
