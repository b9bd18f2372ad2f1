"""Incremental jobs: streaming k-means and streaming ingestion of claims events."""
