"""Readers and staging loaders for raw files."""
