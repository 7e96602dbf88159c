"""Batch jobs that connect operators to sinks."""
