"""Structured Streaming jobs. Each processes the available files and stops; the next run resumes from there."""
