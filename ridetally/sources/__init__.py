"""Data sources and sinks: tables, topics, result stores and scratch storage."""
