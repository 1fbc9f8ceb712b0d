"""Readers, declared schemas, ingest jobs and sinks."""
