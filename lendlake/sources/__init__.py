"""Readers and writers for input tables, landed files, catalogues, stored tables and logs."""
