"""Data quality rules, input audits and source-to-sink reconciliation."""
