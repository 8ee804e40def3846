"""Structured Streaming jobs.

Each ``start_*`` function takes a streaming DataFrame and a snapshot store, and returns the running
query. The store holds the job's tables and checkpoint, so restarting a job on the same store
resumes it. With a trigger ``interval`` such as ``"30 minutes"``, a job runs indefinitely; without
one, it processes all available data and stops.

Functions that take ``(spark, data_dir)`` replay a stored table through the same jobs.
"""
