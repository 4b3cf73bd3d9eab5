"""Projections that parse raw syslog lines and JSON documents into typed events."""
