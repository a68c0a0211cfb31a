"""Structured Streaming jobs that incrementally update tables as new files arrive.

Rows can arrive weeks late and none may be dropped, so no job sets a watermark. Each job processes
the available data and stops, or keeps running if its ``TriggerConfig`` has an interval. When
restarted with the same output directory, it resumes without losing or duplicating rows.
"""
