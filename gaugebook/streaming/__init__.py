"""Structured Streaming versions of the ingestion jobs.

Every job checkpoints its progress and can be stopped and restarted at any time.
"""
