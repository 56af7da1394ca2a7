"""Plans of the caseload library."""
