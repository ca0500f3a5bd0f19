"""Readers for raw tables, and readers and writers for stored tables."""
