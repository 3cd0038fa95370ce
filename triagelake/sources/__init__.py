"""Readers and writers for the pipeline's tables and the raw zone."""
