"""Structured Streaming jobs that keep profiles and validation results current as files land."""
