"""Structured Streaming jobs: incremental ingestion of export files."""

from civitas.streaming.ingest import committed_attempts, read_ingested, start_export_ingest

__all__ = ["committed_attempts", "read_ingested", "start_export_ingest"]
