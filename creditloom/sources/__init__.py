"""Readers and writers for tables, file feeds, the warehouse and output folders."""
