"""Reusable relational steps the reports are built from."""
