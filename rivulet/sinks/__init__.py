"""Sinks: labelled text (print-style) for batch and stream, and topic messages."""
