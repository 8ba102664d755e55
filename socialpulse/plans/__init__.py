"""Whole jobs: query entry points, publishing, reports and incremental runs."""
