"""Pay, headcount and history reports."""
