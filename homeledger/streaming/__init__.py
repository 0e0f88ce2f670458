"""Streaming jobs that update tables as extracts arrive. Late data is never dropped."""
