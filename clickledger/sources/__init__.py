"""Readers for feeds and delivered files, and writers for tables and CSV exports."""
