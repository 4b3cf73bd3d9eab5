"""Investigations and reports over stored events, probes and alerts."""
