"""Readers for raw tables and landed files, and sinks for results."""
