"""Structured Streaming jobs that incrementally update tables as rows and files arrive.

No job uses a watermark: late data is always processed, and results do not depend on micro-batch
boundaries or restarts.
"""
