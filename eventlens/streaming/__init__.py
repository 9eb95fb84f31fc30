"""Structured Streaming execution of the operators, with exactly-once results across restarts."""
