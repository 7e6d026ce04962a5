"""Readers and writers for folder trees, image files, tables, CSV exports and model files."""
