"""Column expressions shared by the jobs: time, rules, text and JSON helpers."""
