"""Readers and writers: capture tables, the column-kind sidecar, run reports."""
