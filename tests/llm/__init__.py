"""Tests for the training-data operators. All texts, pages, insults and credentials in them are synthetic."""
