"""Structured Streaming jobs that keep results current as history arrives."""
