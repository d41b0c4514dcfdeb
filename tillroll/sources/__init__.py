"""Readers and writers: landed files, CSV exports, stored layer tables and a
relational source over JDBC."""
