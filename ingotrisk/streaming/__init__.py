"""Structured Streaming jobs that update prices, holdings and VaR from the feeds."""
