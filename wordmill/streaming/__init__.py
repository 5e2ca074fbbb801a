"""Structured Streaming jobs. Each commits after every micro-batch and produces the same result across restarts."""
