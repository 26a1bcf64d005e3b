"""Readers of stored pages, lake objects and tables."""
