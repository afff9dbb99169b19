"""Readers for stored tables and landed text lines, text sinks and catalog tables."""
