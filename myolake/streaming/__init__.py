"""Streaming jobs. Each takes a streaming DataFrame and returns the running query.

No job uses a watermark: devices upload weeks late, and late signals must not be dropped. All jobs
resume from their checkpoint without losing or duplicating input.
"""
