"""Batch jobs that read from input locations and write to output locations."""
