"""Queries on country reference data: filters, derived metrics and cross-country comparisons."""
