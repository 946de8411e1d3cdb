"""Batch jobs implemented as DataFrame transformations."""
