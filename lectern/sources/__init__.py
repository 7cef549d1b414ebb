"""Schemas, readers and table publishing."""
