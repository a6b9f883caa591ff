"""Readers and writers for the inputs of the concept engine."""
