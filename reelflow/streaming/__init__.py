"""Structured Streaming jobs: continuous staging, running statistics, upserts."""
