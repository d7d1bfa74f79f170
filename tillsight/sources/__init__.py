"""Readers and writers for CSV input files, stored tables, exports and relational databases."""
