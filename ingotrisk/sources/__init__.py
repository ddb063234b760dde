"""Readers and writers: input tables, CSV deliveries and stored tables."""
