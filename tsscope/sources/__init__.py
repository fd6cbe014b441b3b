"""Readers of observation tables, the variable catalogue and CSV exports."""
