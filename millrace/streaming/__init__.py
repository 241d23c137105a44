"""Resumable streaming queries that write to persistent tables."""
