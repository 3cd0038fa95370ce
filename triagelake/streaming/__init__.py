"""Structured Streaming jobs: continuous triage, monitors and incremental silver."""
