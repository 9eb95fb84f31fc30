"""Idempotent output sinks."""
