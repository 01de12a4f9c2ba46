"""Structured Streaming support: micro-batch execution, table replay and live views."""
