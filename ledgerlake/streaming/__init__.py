"""Structured Streaming front ends: file ingestion and incremental reports."""
