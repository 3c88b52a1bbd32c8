"""Batch jobs that connect operators to their inputs, outputs and reports.

A job only overwrites its own subdirectories, never the output directory itself.
"""
