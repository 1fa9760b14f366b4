"""Structured Streaming jobs that keep tables current as export files arrive."""
