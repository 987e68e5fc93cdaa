"""Structured Streaming ingests of landed vendor batches."""
