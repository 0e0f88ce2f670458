"""Jobs that compose operators to write tables and reports."""
