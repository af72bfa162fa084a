"""Declared schemas, readers of landed feeds, and sinks."""
