"""Functions of the caseload library."""
