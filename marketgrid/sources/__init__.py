"""Readers for the landed tables, and parsers for the CSV bodies and HTML pages they hold."""
