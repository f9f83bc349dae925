"""Operators: functions from a :class:`~tillscope.sources.tables.Tables` to a DataFrame."""
