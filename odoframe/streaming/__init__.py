"""Structured Streaming jobs: snapshot ingest, ping cleaning and trip upkeep from landing files."""
