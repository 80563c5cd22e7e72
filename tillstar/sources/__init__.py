"""Readers and writers for tables, raw CSV folders, SQL databases and shared scratch storage."""
