"""Reusable DataFrame operators: current status, checklists, scoring, corrections."""
