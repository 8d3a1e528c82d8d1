"""Structured Streaming jobs that update tables incrementally as files arrive.

Each job stores its checkpoint and tables in one directory and can be stopped and restarted at any point.
No job uses a watermark, so results and corrections are processed no matter how late they arrive.
"""
