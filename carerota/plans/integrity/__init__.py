"""Constraint checks, and deletes that preserve referential integrity."""
