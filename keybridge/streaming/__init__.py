"""Incremental ingestion of arriving export files with Structured Streaming."""

from keybridge.streaming.ingest import ingest_files, ingested_rejects, ingested_rows

__all__ = ["ingest_files", "ingested_rejects", "ingested_rows"]
