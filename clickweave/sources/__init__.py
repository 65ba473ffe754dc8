"""Readers for the shop's tables, log folders and beacon streams."""
