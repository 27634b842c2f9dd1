"""Structured Streaming jobs over arriving files, checkpointed and restart-safe."""
