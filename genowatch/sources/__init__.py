"""Readers for delivered files and curated lookup files."""
