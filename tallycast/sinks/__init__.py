"""Idempotent sinks: tables, text files and topics."""
