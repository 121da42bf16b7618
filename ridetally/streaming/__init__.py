"""Structured Streaming jobs. Each resumes after a stop or crash at any point without data loss or double counting."""
