"""Structured Streaming ingest of arriving invoice lines and its running reports."""
