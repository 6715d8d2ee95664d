"""Structured Streaming jobs that incrementally update tables as feed data arrives.

Rows can arrive days late and must still be counted, so no job uses a watermark, and results are
independent of batch boundaries and arrival order. Reprocessing a micro-batch is idempotent, which
together with checkpointing lets a job stop at any point and resume.
"""
