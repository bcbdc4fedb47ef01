"""Structured Streaming forms of the operators: keyed state, idempotent sinks and runners."""
