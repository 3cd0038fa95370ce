"""Whole jobs: batch triage, raw-to-silver, and the end-to-end refresh."""
