"""Readers and loaders: raw tables in, canonical typed frames out."""
