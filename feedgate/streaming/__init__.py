"""Structured Streaming jobs. Each resumes from its own checkpoint with exactly-once semantics."""
