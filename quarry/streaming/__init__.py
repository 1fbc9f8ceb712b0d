"""Structured Streaming jobs: purchase-line ingest with de-duplication,
detection alerts and per-feed smoothing of frame probabilities.

Each job reads a landing folder of Parquet files as a stream with a
declared schema, keeps its progress in a checkpoint folder and writes to a
file sink, so a stopped query resumes where it left off and no row is
written twice.
"""
