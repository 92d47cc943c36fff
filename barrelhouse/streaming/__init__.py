"""Structured Streaming jobs.

No job sets a watermark: late corrections, even to decades-old data, are processed like any row.
"""
