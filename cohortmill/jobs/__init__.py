"""Batch jobs that read a catalog or DataFrame, write output to storage, and are safe to rerun."""
