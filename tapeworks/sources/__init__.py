"""Data sources and sinks: captures, the trade log, keyed tables and scratch storage."""
