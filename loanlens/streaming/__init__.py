"""Structured Streaming jobs over file sources, with checkpoints."""
