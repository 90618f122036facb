"""Source data profiling: exact profiles, sketch-based estimates and extracts."""
