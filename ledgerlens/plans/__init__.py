"""Batch jobs: each composes operators and publishes its tables to an output folder."""
