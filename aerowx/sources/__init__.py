"""Readers of landed files and handling of delivered archives and payloads."""
