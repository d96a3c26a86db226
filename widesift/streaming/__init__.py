"""Structured Streaming jobs that incrementally update audits, profiles and scores."""
