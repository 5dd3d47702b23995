"""Readers that turn text lines and ordinary tables into baskets, and writers for results."""
