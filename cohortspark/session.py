"""Session-level helpers shared by every job.

* ``shared_folder`` / ``scratch_folder``: job output that must be visible to every
  executor lives under the session's ``spark.checkpoint.dir``, never a local temp dir.
* ``cut_lineage``: reliable checkpoint, so iterative jobs keep a bounded plan and
  survive the loss of an executor.
* ``dense_index``: a 0-based, gap-free index in sort order computed with a range
  shuffle and per-partition offsets, so no single task sees the whole key set.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_LOW_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def shared_folder(spark: SparkSession) -> str:
    """The folder every executor can reach, as configured for checkpoints."""
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return folder.rstrip("/")


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder for one run's intermediate or output tables."""
    return f"{shared_folder(spark)}/cohortspark/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to the shared checkpoint folder and return the reloaded frame."""
    shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)


def num_partitions(spark: SparkSession) -> int:
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "8")))


def dense_index(df: DataFrame, order_cols: list[str], name: str = "idx", start: int = 0) -> DataFrame:
    """Add ``name`` = start, start+1, ... in ascending order of ``order_cols``.

    ``df`` must hold each key once. The keys are range-partitioned and sorted inside
    each partition; each partition's row count (one number per partition) gives its
    offset. The sorted keys are checkpointed first so that offsets and row numbers
    come from one and the same materialisation.
    """
    spark = df.sparkSession
    ordered = (
        df.repartitionByRange(num_partitions(spark), *[F.col(c).asc_nulls_first() for c in order_cols])
        .sortWithinPartitions(*[F.col(c).asc_nulls_first() for c in order_cols])
        .withColumn("_row_id", F.monotonically_increasing_id())
    )
    ordered = cut_lineage(ordered)
    part = F.shiftright(F.col("_row_id"), _LOW_BITS)
    counts = ordered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    offsets = counts.select(
        "_part",
        (F.sum("_rows").over(Window.orderBy("_part")) - F.col("_rows")).alias("_offset"),
    )
    low_mask = (1 << _LOW_BITS) - 1
    return (
        ordered.join(F.broadcast(offsets), part == F.col("_part"))
        .withColumn(
            name,
            (F.lit(start) + F.col("_offset") + F.col("_row_id").bitwiseAND(F.lit(low_mask))),
        )
        .drop("_row_id", "_part", "_offset")
    )


def require_rows(df: DataFrame, what: str) -> None:
    """Raise ValueError if ``df`` has no row (used to reject unknown parameters)."""
    if df.limit(1).count() == 0:
        raise ValueError(what)


_SHIPPED: set = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per Spark application).

    Operators that run NumPy code on executors call this. The package is zipped in
    memory, written to the shared folder and added like ``--py-files``.
    """
    import io
    import os
    import zipfile

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for folder, _, files in os.walk(root):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(folder, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(root)))
    target = f"{scratch_folder(spark, 'package')}/cohortspark.zip"
    jvm = sc._jvm
    path = jvm.org.apache.hadoop.fs.Path(target)
    out = path.getFileSystem(sc._jsc.hadoopConfiguration()).create(path, True)
    out.write(bytearray(buf.getvalue()))
    out.close()
    sc.addPyFile(target)
    _SHIPPED.add(sc.applicationId)
