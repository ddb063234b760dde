"""Batch jobs that maintain persisted tables. Each is safe to interrupt at any point and rerun."""
