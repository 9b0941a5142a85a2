"""Reusable DataFrame operators: matching, deduplication, ordered runs, checks."""
