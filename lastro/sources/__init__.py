"""Readers: raw tables, bronze feed payloads, statement reports, toll archives, JDBC."""
