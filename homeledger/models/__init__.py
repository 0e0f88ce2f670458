"""Statistical models of the residential market."""
