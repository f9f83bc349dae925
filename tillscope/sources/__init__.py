"""Typed table scans, delimited text import and export, arriving receipt files."""
