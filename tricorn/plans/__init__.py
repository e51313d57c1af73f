"""Reusable DataFrame plans that keep partitions balanced under key skew."""
