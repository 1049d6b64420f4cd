"""Structured Streaming jobs.

``sinks`` builds stream writers that incrementally update an output table and work with any
trigger. ``jobs`` replays stored tables through those writers until all available data is processed.
No watermarks are used, because late data must never be dropped.
"""
