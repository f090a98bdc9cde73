"""Streaming jobs."""

from cohortspark.streaming.bouts import stream_bout_summary

__all__ = ["stream_bout_summary"]
