"""Structured Streaming jobs over the ping and stop topics."""
