"""Readers: stored tables, CSV event parts, topic records and platform feeds."""
