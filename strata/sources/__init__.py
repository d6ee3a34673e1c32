"""Readers: declared-schema scans of the survey tables and cleaning loaders."""
