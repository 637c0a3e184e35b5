"""Operators: payload parsing, reconciliation, work orders and reports."""
