"""Readers and writers for text formats, typed tables and state tables."""
