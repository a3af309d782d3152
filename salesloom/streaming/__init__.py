"""Structured Streaming jobs that keep tables current as files and rows arrive."""
