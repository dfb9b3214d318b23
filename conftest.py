"""Registers the shared fixtures once, so that all test folders use the same session."""

pytest_plugins = ["tests.fixtures"]
