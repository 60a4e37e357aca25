"""Readers for retailer source files and previously loaded tables."""
