"""Structured Streaming jobs: incremental loading of landed pages and live load counters."""
