"""Scans of the raw tables and the sample table built from decoded sheet rows."""
