"""Sources of the caseload library."""
