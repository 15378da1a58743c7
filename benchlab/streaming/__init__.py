"""Structured Streaming jobs: windowed connection counts, validating ingestion,
scoring with a saved model, and restartable report ingestion. Progress lives
in checkpoint folders, so a stopped job resumes without loss or duplication."""
