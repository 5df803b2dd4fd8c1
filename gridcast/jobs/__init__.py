"""Batch jobs that read and write caller-specified tables."""
