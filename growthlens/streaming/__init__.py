"""Structured Streaming jobs: event dedupe and continuous sessionization with derived tables."""

__all__ = []
