"""Reporting periods, report assembly and publishing jobs for the daily reports."""
