"""Structured Streaming jobs: landed CSV lines and scenario requests, processed as they arrive."""
