"""Idempotent end-to-end batch jobs that take input and output locations and write tables."""
