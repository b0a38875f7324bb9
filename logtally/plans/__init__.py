"""Whole jobs: imports, report runs, maintenance and history over stored tables."""
