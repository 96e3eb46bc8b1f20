"""Dashboards and alarms over the metrics that loads and queries emit."""
