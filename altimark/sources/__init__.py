"""Readers of the raw sources and the layered table store."""
