"""Structured Streaming versions of the extracts and of event deduplication."""
