"""Structured Streaming jobs: token counts over search lines and continuous log ingest."""
