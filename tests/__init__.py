"""Tests of the caseload library."""
