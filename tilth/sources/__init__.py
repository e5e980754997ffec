"""Readers of the delivered tables and raw exports, and the sinks."""
