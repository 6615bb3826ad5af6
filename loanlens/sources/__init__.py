"""Readers and writers for the loan-intake tables."""
