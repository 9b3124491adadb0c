"""Structured Streaming jobs: ingestion, lake writes, detectors with keyed state."""
