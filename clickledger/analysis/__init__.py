"""Exact and approximate analyses of the facts, beyond the daily reports."""
