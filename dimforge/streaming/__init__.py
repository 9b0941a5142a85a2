"""Incremental and streaming versions of the loads."""
