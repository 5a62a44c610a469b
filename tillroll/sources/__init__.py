"""Readers and writers: raw invoice lines, stored warehouse tables, saved rule files."""
