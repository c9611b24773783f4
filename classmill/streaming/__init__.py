"""Structured Streaming jobs.

Each job takes streaming DataFrames from any source and a folder for its output and checkpoint, and
returns a `DataStreamWriter` to pass to `runtime.start`. When restarted with the same folder, a job
resumes from its checkpoint with exactly-once semantics.
"""
