"""Operators of the caseload library."""
