"""Maintenance reports: outages, costs, spare parts and before/after analysis."""
