"""Salary and department membership models, fitted with aggregations and stored as tables."""
