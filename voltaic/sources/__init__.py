"""Readers for landed tables, the snapshot store for written tables, and SQL
over the readings."""
