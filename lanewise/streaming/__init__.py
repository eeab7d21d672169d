"""Structured Streaming jobs that update stored tables as feed files arrive."""
