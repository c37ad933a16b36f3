"""Batch jobs that read inputs, chain operators and write the results."""
