"""Streaming jobs over the raw claims and event tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortspark.session import scratch_folder
from cohortspark.streaming.ingest import ingest_claims_stream
from cohortspark.streaming.links import update_links


def streaming_event_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the four raw claims tables into canonical events; rerunning on ``out_dir`` resumes."""
    folder = out_dir or scratch_folder(spark, "claims-stream")
    return ingest_claims_stream(spark, data_dir, folder)


def streaming_graph_update(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream lab, diagnosis and drug events into the graph's links; rerunning on ``out_dir`` resumes."""
    return update_links(spark, data_dir, out_dir or scratch_folder(spark, "graph-links"))
