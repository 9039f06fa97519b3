"""Structured Streaming feeds that keep cleaned tables and weekly or monthly counts current as rows arrive."""
