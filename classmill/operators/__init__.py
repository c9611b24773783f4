"""Generic DataFrame operations for any labelled table, independent of table names."""
