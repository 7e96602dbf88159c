"""Idempotent sinks that let an interrupted job rerun without writing duplicates."""
