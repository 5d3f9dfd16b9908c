"""Structured Streaming jobs.

Each job processes the files that have arrived since its last run and returns its persisted result. Rerun it with
the same ``output`` directory to resume from the checkpoint, or set a polling interval to keep it running.
"""
