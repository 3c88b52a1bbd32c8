"""Joins, sorting and graph algorithms that handle data skew."""
