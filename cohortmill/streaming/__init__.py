"""Structured Streaming jobs. Each maintains an output table and resumes from its checkpoint."""
