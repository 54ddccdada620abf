"""Readers and writers for data, rules and results."""
