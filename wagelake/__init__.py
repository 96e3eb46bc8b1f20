"""PySpark jobs for workforce and compensation data.

Employee exports are enriched, validated against data quality rules and published to a keyed profile store
and a pseudonymised Parquet lake. Reports, audits, streaming jobs and models share the same components.
"""

__version__ = "0.3.0"
