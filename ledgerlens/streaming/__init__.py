"""Structured Streaming jobs that update tables incrementally.

Each job is a class bound to an output directory. ``start`` runs it on a streaming DataFrame, resuming from its
checkpoint, and ``read`` returns a snapshot of the table as of the job's instantiation or latest write. Where
defined, ``apply`` commits one named batch and can also be called directly for a backfill.
"""
