"""Structured Streaming jobs over delivered rows and the decision feed."""
