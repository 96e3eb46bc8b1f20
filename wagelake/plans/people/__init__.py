"""Structure derived from the flat tables: reporting lines, duplicate people and job titles."""
