"""Readers for landed feeds and recorded tables, each with an explicit schema."""
