"""Readers and writers for export files, landing tables, the warehouse and scratch space."""
