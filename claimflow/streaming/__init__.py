"""Structured Streaming versions of the jobs, which process files as they arrive.

Claims processing has no lateness bound: a duplicate alert or a late bill matters regardless of age, so a
watermark could never expire state. Each stream therefore persists its state in tables and merges every
micro-batch into them. Writes are keyed by batch ID, which makes replaying a batch idempotent.
If no run date or time is given, a stream uses each batch's processing time.
"""
