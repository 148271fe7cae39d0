"""Streaming jobs that incrementally update tables from a live feed or watched folders."""
