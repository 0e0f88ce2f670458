"""Readers and writers for CSV extracts, the mortgage rate series, exports and stored tables."""
