"""Readers for input tables and uploads, and writers for results, documents and stored tables."""
