"""Readers for the input tables and for CSV files in the landing zone."""
