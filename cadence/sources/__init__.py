"""Readers for the loaded tables and raw export lines, and result sinks."""
