"""Structured Streaming implementations of ingestion and the detection rules."""
