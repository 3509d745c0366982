"""Readers for source tables and documents, and writers for job outputs."""
