"""Structured Streaming jobs: the live job over landed files and the archive consumer."""
