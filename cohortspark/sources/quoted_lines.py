"""Records of text files whose quoted fields may hold line breaks, read by several tasks for each file.

A task that starts in the middle of a file can't tell from its own part whether it starts inside quotes.
It depends on the number of quotes before it, so a first scan counts the quotes of every part. With that,
a second scan joins the lines of each part into records. Records that cross from one part into the next
come in pieces, one or two for each part, and are put together by a small sort.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortspark.session import ship_package

RECORD_SCHEMA = "file long, start long, whole boolean, opens boolean, first boolean, record string"


def _join_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records and pieces of records from (file, start, inside, quotes, line), in the order of the file.

    ``whole`` records are complete. A piece ``opens`` a record or goes on with one. ``first`` marks what
    begins with the first line of a file.
    """
    part, inside = None, False
    held: list[str] = []  # lines of the record that is still open, and how it began
    opens = first = False

    def rows(part: tuple[int, int], whole: bool, opens: bool, first: list[bool], records: pa.Array | list[str]) -> pa.RecordBatch:
        n = len(records)
        flags = [pa.array(np.full(n, flag)) for flag in (whole, opens)]
        places = [pa.array(np.full(n, number)) for number in part]
        return pa.record_batch([*places, *flags, pa.array(first, pa.bool_()), pa.array(records, pa.string())],
                               ["file", "start", "whole", "opens", "first", "record"])

    for batch in batches:
        files, starts = batch.column("file").to_numpy(), batch.column("start").to_numpy()
        quotes, lines = batch.column("quotes").to_numpy(), batch.column("line")
        changes = np.flatnonzero((np.diff(files) != 0) | (np.diff(starts) != 0)) + 1
        bounds = [0, *changes.tolist(), len(batch)] if len(batch) else []
        for low, high in zip(bounds, bounds[1:]):
            here = int(files[low]), int(starts[low])
            begins = here != part
            if begins:
                if held:
                    yield rows(part, False, opens, [first], ["\n".join(held)])
                part, inside, held = here, batch.column("inside")[low].as_py(), []
                opens, first = not inside, here[1] == 0
            closed = (int(inside) + np.cumsum(quotes[low:high])) % 2 == 0
            ends = np.flatnonzero(closed) + low
            inside = not closed[-1]
            at = low
            if len(ends) and (held or begins):  # the record that was open, or the first of this part
                text = "\n".join(held + lines.slice(low, ends[0] + 1 - low).to_pylist())
                yield rows(part, opens, opens, [first], [text])
                held, at, ends, opens, first = [], int(ends[0]) + 1, ends[1:], True, False
            before = np.concatenate(([at - 1], ends[:-1])) if len(ends) else ends
            single = ends[ends - before == 1]
            if len(single):
                yield rows(part, True, True, [False] * len(single), lines.take(pa.array(single)))
            long = [(b + 1, e - b) for b, e in zip(before.tolist(), ends.tolist()) if e - b > 1]
            if long:
                yield rows(part, True, True, [False] * len(long), ["\n".join(lines.slice(*span).to_pylist()) for span in long])
            at = int(ends[-1]) + 1 if len(ends) else at
            held += lines.slice(at, high - at).to_pylist()
    if held:
        yield rows(part, False, opens, [first], ["\n".join(held)])


def quoted_records(spark: SparkSession, path: str) -> DataFrame:
    """(record) for each record of the files at ``path`` but the first of each file, in any order.

    Each quote must open or close a field, or be one of two that stand for a quote inside a field. A quote
    that is never closed makes one record of the rest of its file. A carriage return at the end of a
    record is part of the line end. Empty lines between records are left out.
    """
    ship_package(spark)
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"), F.col("value").alias("line"),
        (F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))).alias("quotes"),
    )
    in_order = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    parts = lines.groupBy("file", "start").agg(F.sum("quotes").alias("quotes"))
    started_inside = parts.select("file", "start", (F.sum("quotes").over(in_order) % 2 == 1).alias("inside")).where("inside")
    started_inside = spark.createDataFrame(started_inside.toArrow())  # a row for some of the parts, each of many megabytes
    placed = lines.join(F.broadcast(started_inside), ["file", "start"], "left").withColumn("inside", F.coalesce("inside", F.lit(False)))
    joined = placed.select("file", "start", "inside", "quotes", "line").mapInArrow(_join_lines, RECORD_SCHEMA)
    records = joined.where("whole").select("first", "record")
    pieces = joined.where("NOT whole").withColumn(
        "number", F.sum(F.col("opens").cast("int")).over(Window.partitionBy("file").orderBy("start", "opens")))
    in_place = F.array_sort(F.collect_list(F.struct("start", "opens", "record")))
    crossing = pieces.groupBy("file", "number").agg(
        F.max("first").alias("first"), F.array_join(F.transform(in_place, lambda piece: piece["record"]), "\n").alias("record"))
    everything = records.unionByName(crossing.select("first", "record"))
    record = F.regexp_replace("record", "\r$", "").alias("record")
    return everything.where("NOT first").select(record).where(F.trim("record") != "")
