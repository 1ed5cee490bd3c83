"""Schemas, readers and writers for the marketplace tables."""
