"""Structured Streaming intake and state: event ingestion, keyed upserts and live profiles."""
