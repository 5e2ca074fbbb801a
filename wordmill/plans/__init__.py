"""End-to-end jobs that validate settings, read a source, apply the operators and write the result tables."""
