"""Structured Streaming versions of the jobs (see :mod:`fleetwatch.streaming.jobs`)."""
