"""Sinks: catalog tables, HTTP delivery and notification, JDBC."""
