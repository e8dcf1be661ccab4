"""Readers for flight CSV lines, topic messages and shard records."""
