"""Structured Streaming jobs: file intake, notice routing, monitoring."""
