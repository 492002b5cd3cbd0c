"""Structured Streaming jobs, each storing its state and results in a single folder."""
