"""Data contracts for feeds: validation against registered schemas and schema version tracking."""
