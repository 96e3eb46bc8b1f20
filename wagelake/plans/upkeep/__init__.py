"""Maintenance jobs for published data: lake repair, retention and erasure."""
