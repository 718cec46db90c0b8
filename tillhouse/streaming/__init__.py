"""Structured Streaming jobs that incrementally update tables as transaction files arrive."""
