"""Readers for landed tables, pages and responses, and writers for the outputs."""
