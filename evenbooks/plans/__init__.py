"""Batch jobs that read their sources, apply the operators and publish tables."""
