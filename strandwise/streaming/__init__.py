"""Structured Streaming jobs. Each checkpoints to its output folder and resumes from there.

No job sets a watermark, so late rows are never dropped. Redelivered rows are counted only once.
"""
