"""Structured Streaming jobs that keep stored results up to date.

Each job takes streaming DataFrames and an output folder, which also holds its checkpoint. When
restarted on the same folder, a job resumes from that checkpoint with exactly-once semantics.
"""
