"""Structured Streaming jobs that keep tables and metrics up to date.

Each job takes a streaming DataFrame and a checkpoint directory, and returns the running query. By default it
processes the available data and stops; given an `interval`, such as `"5 minutes"`, it keeps running on that
trigger. When restarted from the same checkpoint, it resumes without losing or duplicating rows.

No job sets a watermark: a sale may be registered years late and must still be counted.
"""
