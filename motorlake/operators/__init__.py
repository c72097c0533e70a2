"""Reusable DataFrame operators: joins, ranking, id assignment, profiling, checks."""
