"""Resumable multi-step pipelines for full and incremental refreshes."""
