"""Readers for tables, record files, JSON documents and log lines."""
