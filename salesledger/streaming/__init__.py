"""Structured Streaming jobs that keep the order figures current as rows arrive.

Every job reads order files from a landing folder with the declared schema,
keeps its progress in a checkpoint folder and writes idempotently, so a job
stopped and restarted any number of times ends with the same tables as one
uninterrupted run.
"""
