"""Batch jobs for loading, merging, ranking, publishing and end-to-end update cycles."""
