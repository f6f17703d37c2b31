"""Structured Streaming jobs. Each ``start_*`` function adds its queries to a StreamGroup."""
