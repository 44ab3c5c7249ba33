"""Structured Streaming jobs over the append-only response logs."""
