"""Readers of landed feeds and request tables, and sinks for published tables and exports."""
