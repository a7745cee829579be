"""Structured Streaming jobs: the topic sessionizer, per-user state, platform feeds, replay pacing."""
