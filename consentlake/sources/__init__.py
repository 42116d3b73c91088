"""Readers for landed tables and API response pages."""
