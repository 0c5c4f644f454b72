"""Readers and writers: input tables, raw log files, JDBC warehouses, SQL."""
