"""Streaming jobs over the comment feed."""
