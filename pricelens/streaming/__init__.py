"""Structured Streaming forms of the ingest and activity jobs.

Every stream runs to the end of the available input (``trigger(availableNow=True)``)
with a checkpoint, so a stopped run resumes without losing or repeating batches.
"""
