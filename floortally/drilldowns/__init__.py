"""Intermediate steps of the daily report, for tracing a reported value back to its source rows."""
