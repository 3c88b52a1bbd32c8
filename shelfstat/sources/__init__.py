"""Readers, writers and storage locations for job data."""
