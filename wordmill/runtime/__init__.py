"""Cluster utilities used by all jobs: shared storage, size-aware joins and worker setup."""
