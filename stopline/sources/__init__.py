"""Readers and writers for tables, incoming CSV files, exports and incrementally updated stores."""
