"""Structured Streaming jobs that update tables incrementally. Each can be stopped and resumed."""
