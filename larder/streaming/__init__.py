"""Structured Streaming jobs over claims, provider edits and uploads."""
